WITH act AS (
  SELECT day, line->>'uid' AS uid, line->>'UnixtimeStamp' AS ts
  FROM activity_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
activity AS (
  SELECT day, uid, CAST(ts AS BIGINT) AS active_ms FROM act
  WHERE uid IS NOT NULL AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
times AS (
  SELECT uid, day AS active_day, active_ms AS last_active_ms FROM activity
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY day DESC, active_ms DESC) = 1),
split AS (SELECT day, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines),
fields AS (SELECT day, trim(p[2], ' ') AS uid, trim(p[4], ' ') AS lv, p[6] AS up FROM split WHERE len(p) = 8),
levels AS (
  SELECT uid, day AS level_day, CAST(lv AS INTEGER) AS level FROM fields
  WHERE uid <> '' AND regexp_full_match(lv, '-?[0-9]+') AND TRY_CAST(lv AS INTEGER) IS NOT NULL
    AND regexp_full_match(up, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(up, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY day DESC, strptime(up, '%Y-%m-%d %H:%M:%S') DESC, CAST(lv AS INTEGER) DESC) = 1),
messages AS (
  SELECT try(decode(msg_value)) AS v FROM relation_messages WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0),
follows AS (
  SELECT v->>'followeruid' AS follower_uid, v->>'followuid' AS followee_uid FROM messages
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND v->>'type' = 'user_relation_follow'),
named AS (SELECT * FROM follows WHERE follower_uid <> '' AND followee_uid <> ''),
ids AS (
  SELECT uid FROM times UNION SELECT uid FROM levels
  UNION SELECT follower_uid FROM named UNION SELECT followee_uid FROM named),
window_lines AS (SELECT DISTINCT line FROM rating_lines WHERE day BETWEEN '20260102' AND '20260131'),
rat AS (
  SELECT line->>'uid' AS uid, line->>'rating' AS rating, line->>'timestamp' AS ts
  FROM window_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
latest AS (
  SELECT uid, rating, row_number() OVER (PARTITION BY uid ORDER BY CAST(ts AS BIGINT) DESC, rating DESC) AS rank FROM rat
  WHERE uid IS NOT NULL AND rating <> '0' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
rules AS (
  SELECT uid,
         count(*) = 3 AND bool_and(NOT regexp_matches(rating, '[CD]')) AS three_b,
         count(*) = 3 AND bool_and(rank > 2 OR NOT regexp_matches(rating, '[BCD]')) AS two_a
  FROM latest WHERE rank <= 3 GROUP BY uid)
SELECT i.uid, t.last_active_ms, t.active_day, l.level, l.level_day,
       CASE WHEN (r.three_b AND l.level >= 15) OR (r.two_a AND l.level >= 4) THEN 1 END AS flag
FROM ids i LEFT JOIN times t ON i.uid = t.uid LEFT JOIN levels l ON i.uid = l.uid LEFT JOIN rules r ON i.uid = r.uid
