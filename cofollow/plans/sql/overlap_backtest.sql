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
    FROM events WHERE msg_ts < TIMESTAMP '2026-01-25 00:00:00') WHERE n = 1),
edges AS (
  SELECT follower_uid, followee_uid FROM last_op WHERE op = 'follow'
  UNION
  SELECT follower_uid, followee_uid FROM graph_follows g WHERE NOT EXISTS (
    SELECT 1 FROM last_op o WHERE o.follower_uid = g.follower_uid AND o.followee_uid = g.followee_uid)),
later AS (SELECT DISTINCT follower_uid, followee_uid FROM events WHERE op = 'follow' AND msg_ts >= TIMESTAMP '2026-01-25 00:00:00'),
act AS (SELECT day, line->>'uid' AS uid, line->>'UnixtimeStamp' AS ts
  FROM activity_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
active AS (
  SELECT DISTINCT uid FROM act
  WHERE day BETWEEN '20260120' AND '20260124' AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
seeds AS (SELECT uid, flag FROM graph_users WHERE level >= 4 AND uid IN (SELECT uid FROM active)),
fan_edges AS (SELECT * FROM edges WHERE follower_uid IN (SELECT uid FROM active) AND followee_uid IN (SELECT uid FROM seeds)),
pairs AS (
  SELECT s.followee_uid AS uid, c.followee_uid AS candidate, count(DISTINCT s.follower_uid) AS overlap
  FROM fan_edges s JOIN fan_edges c ON s.follower_uid = c.follower_uid AND s.followee_uid <> c.followee_uid
  WHERE c.followee_uid IN (SELECT uid FROM seeds WHERE flag = 1) GROUP BY 1, 2),
marked AS (
  SELECT overlap, e.follower_uid IS NOT NULL AS before, l.follower_uid IS NOT NULL AS later
  FROM pairs p LEFT JOIN edges e ON e.follower_uid = p.uid AND e.followee_uid = p.candidate
  LEFT JOIN later l ON l.follower_uid = p.uid AND l.followee_uid = p.candidate)
SELECT overlap, count(*) AS pairs, count(*) FILTER (before) AS already, count(*) FILTER (later AND NOT before) AS followed,
       count(*) FILTER (later AND NOT before) / nullif(count(*) - count(*) FILTER (before), 0) AS uptake
FROM marked GROUP BY 1
