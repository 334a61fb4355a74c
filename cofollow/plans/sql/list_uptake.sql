WITH msgs AS (SELECT DISTINCT msg_partition, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS msg_ts, msg_value FROM relation_messages),
decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS v FROM msgs
  WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0),
records AS (
  SELECT msg_partition, msg_offset, msg_ts, v->>'type' AS type, v->>'followeruid' AS follower_uid, v->>'followuid' AS followee_uid
  FROM decoded WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
events AS (
  SELECT msg_partition, msg_offset, msg_ts, follower_uid, followee_uid,
         CASE type WHEN 'user_relation_follow' THEN 'follow' ELSE 'unfollow' END AS op
  FROM records
  WHERE type IN ('user_relation_follow', 'user_relation_unfollow') AND follower_uid <> '' AND followee_uid <> ''),
last_op AS (
  SELECT follower_uid, followee_uid, op FROM (
    SELECT *, row_number() OVER (PARTITION BY follower_uid, followee_uid ORDER BY msg_ts DESC, msg_offset DESC, msg_partition DESC) AS n
    FROM events WHERE msg_ts < TIMESTAMP '2026-01-25 04:00:00') WHERE n = 1),
edges AS (
  SELECT follower_uid, followee_uid FROM last_op WHERE op = 'follow'
  UNION
  SELECT follower_uid, followee_uid FROM graph_follows g WHERE NOT EXISTS (
    SELECT 1 FROM last_op o WHERE o.follower_uid = g.follower_uid AND o.followee_uid = g.followee_uid)),
later AS (SELECT DISTINCT follower_uid, followee_uid FROM events WHERE op = 'follow' AND msg_ts >= TIMESTAMP '2026-01-25 04:00:00'),
split AS (SELECT shard, line, string_split(line, chr(9)) AS p FROM list_lines),
lists AS (SELECT shard, line, p[1] AS uid, string_split(p[2], ',') AS items FROM split WHERE len(p) = 2),
pub AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY shard DESC, line DESC) AS n FROM lists WHERE len(items) >= 2),
places AS (SELECT uid, unnest(items) AS candidate, generate_subscripts(items, 1) AS place FROM pub WHERE n = 1),
shown AS (SELECT uid, candidate, min(place) AS position FROM places GROUP BY 1, 2),
marked AS (
  SELECT position, e.follower_uid IS NOT NULL AS before, l.follower_uid IS NOT NULL AS later
  FROM shown s LEFT JOIN edges e ON e.follower_uid = s.uid AND e.followee_uid = s.candidate
  LEFT JOIN later l ON l.follower_uid = s.uid AND l.followee_uid = s.candidate)
SELECT CAST(position AS INTEGER) AS position, count(*) AS shown, count(*) FILTER (before) AS already,
       count(*) FILTER (later AND NOT before) AS followed,
       count(*) FILTER (later AND NOT before) / nullif(count(*) - count(*) FILTER (before), 0) AS uptake
FROM marked GROUP BY 1
