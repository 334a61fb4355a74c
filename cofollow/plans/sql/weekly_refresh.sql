WITH msgs AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts, msg_value FROM relation_messages),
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
last AS (
  SELECT follower_uid, followee_uid, op FROM (
    SELECT *, row_number() OVER (PARTITION BY follower_uid, followee_uid ORDER BY msg_ts DESC, msg_offset DESC, msg_partition DESC) AS n
    FROM events) WHERE n = 1),
graph AS (
  SELECT follower_uid, followee_uid FROM (SELECT DISTINCT follower_uid, followee_uid FROM graph_follows) g
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.follower_uid = g.follower_uid AND l.followee_uid = g.followee_uid)
  UNION ALL
  SELECT follower_uid, followee_uid FROM last WHERE op = 'follow'),
act AS (
  SELECT day, line->>'uid' AS uid, line->>'UnixtimeStamp' AS ts
  FROM activity_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
activity AS (
  SELECT day, uid, CAST(ts AS BIGINT) AS active_ms FROM act
  WHERE uid IS NOT NULL AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
split AS (SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines),
fields AS (SELECT day, trim(p[2], ' ') AS uid, trim(p[4], ' ') AS lv, p[6] AS up FROM split WHERE len(p) = 8),
updates AS (
  SELECT day, uid, CAST(lv AS INTEGER) AS level, strptime(up, '%Y-%m-%d %H:%M:%S') AS updated_at FROM fields
  WHERE uid <> '' AND regexp_full_match(lv, '-?[0-9]+') AND TRY_CAST(lv AS INTEGER) IS NOT NULL
    AND regexp_full_match(up, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(up, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
window_lines AS (SELECT DISTINCT line, CAST(NULL AS VARCHAR) AS day FROM rating_lines WHERE day BETWEEN '20260102' AND '20260131'),
rat AS (
  SELECT day, line->>'uid' AS uid, line->>'rating' AS rating, line->>'timestamp' AS ts
  FROM window_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
ratings AS (
  SELECT day, uid, rating, CAST(ts AS BIGINT) AS rated_s FROM rat
  WHERE uid IS NOT NULL AND rating IS NOT NULL AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
latest AS (
  SELECT uid, rating, rated_s,
         row_number() OVER (PARTITION BY uid ORDER BY rated_s DESC, rating DESC) AS rank
  FROM ratings WHERE rating <> '0'),
top3 AS (SELECT * FROM latest WHERE rank <= 3),
rules AS (
  SELECT uid,
         count(*) = 3 AND bool_and(NOT contains(rating, 'C') AND NOT contains(rating, 'D')) AS three_b,
         count(*) = 3 AND bool_and(rank > 2 OR (NOT contains(rating, 'B') AND NOT contains(rating, 'C') AND NOT contains(rating, 'D'))) AS two_a
  FROM top3 GROUP BY uid),
ids AS (SELECT follower_uid AS uid FROM events WHERE op = 'follow' UNION SELECT followee_uid FROM events WHERE op = 'follow'),
graph_users2 AS (
  SELECT uid, last_active_ms, level, flag FROM graph_users
  UNION ALL
  SELECT uid, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM ids WHERE uid NOT IN (SELECT uid FROM graph_users)),
batch AS (SELECT uid, max(active_ms) AS m FROM activity WHERE day = '20260131' GROUP BY uid),
kept AS (SELECT * FROM updates WHERE day = '20260131' AND updated_at >= TIMESTAMP '2026-01-31 00:00:00'),
best AS (SELECT uid, level FROM (
  SELECT uid, level, row_number() OVER (PARTITION BY uid ORDER BY updated_at DESC, level DESC) AS n FROM kept) WHERE n = 1),
all_ids AS (SELECT uid FROM graph_users2 UNION SELECT uid FROM batch UNION SELECT uid FROM best),
refreshed AS (
  SELECT i.uid, coalesce(b.m, u.last_active_ms) AS last_active_ms, coalesce(l.level, u.level) AS level, u.flag
  FROM all_ids i LEFT JOIN graph_users2 u ON i.uid = u.uid LEFT JOIN batch b ON i.uid = b.uid LEFT JOIN best l ON i.uid = l.uid),
flagged AS (
  SELECT u.uid, u.last_active_ms, u.level,
         CASE WHEN (r.three_b AND u.level >= 15) OR (r.two_a AND u.level >= 4) THEN 1 WHEN u.flag = 1 THEN 0 ELSE u.flag END AS flag
  FROM refreshed u LEFT JOIN rules r ON u.uid = r.uid),
edges AS (SELECT follower_uid, followee_uid FROM graph),
active AS (SELECT uid FROM flagged WHERE last_active_ms >= 1769385600000),
seeds AS (SELECT uid FROM flagged WHERE last_active_ms >= 1769385600000 AND level >= 4),
cands AS (SELECT uid FROM flagged WHERE last_active_ms >= 1769385600000 AND level >= 4 AND flag = 1),
paths AS (
  SELECT DISTINCT s.followee_uid AS uid, s.follower_uid AS fan_uid, c.followee_uid AS candidate_uid
  FROM edges s JOIN edges c ON s.follower_uid = c.follower_uid
  WHERE s.follower_uid IN (SELECT uid FROM active)
    AND s.followee_uid IN (SELECT uid FROM seeds)
    AND c.followee_uid IN (SELECT uid FROM cands)
    AND c.followee_uid <> s.followee_uid),
pairs AS (SELECT uid, candidate_uid, count(*) AS overlap FROM paths GROUP BY uid, candidate_uid),
ranked AS (
  SELECT uid, candidate_uid, overlap,
         row_number() OVER (PARTITION BY uid ORDER BY overlap DESC, candidate_uid) AS rank
  FROM pairs WHERE overlap > 2),
top AS (SELECT uid, candidate_uid, overlap, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 30),
lists AS (SELECT uid, list(candidate_uid ORDER BY rank) AS items FROM top GROUP BY uid),
published AS (SELECT 'cache:guide:recommend:friends:' || uid AS key, items FROM lists WHERE len(items) >= 2),
snapshot AS (SELECT key, items, CAST(expires_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS expires_at FROM served_lists)
SELECT key, items, expires_at FROM snapshot
WHERE expires_at > TIMESTAMP '2026-02-01 04:00:00' AND key NOT IN (SELECT key FROM published)
UNION ALL
SELECT key, items, TIMESTAMP '2026-02-01 04:00:00' + INTERVAL 2592000 SECOND AS expires_at FROM published
