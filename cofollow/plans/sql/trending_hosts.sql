WITH decoded AS (
  SELECT try(decode(msg_value)) AS v FROM relation_messages WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0),
follows AS (
  SELECT v->>'followeruid' AS follower_uid, v->>'followuid' AS uid, v->>'timestamp' AS ts
  FROM decoded WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND v->>'type' = 'user_relation_follow'),
timed AS (
  SELECT follower_uid, uid, CAST(ts AS BIGINT) // 3600 AS hours FROM follows
  WHERE follower_uid <> '' AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) BETWEEN 0 AND 253402300799),
counts AS (SELECT hours, uid, count(DISTINCT follower_uid) AS new_fans FROM timed GROUP BY hours, uid)
SELECT make_timestamp(hours * 3600000000) AS hour, uid, new_fans,
       row_number() OVER (PARTITION BY hours ORDER BY new_fans DESC, uid) AS rank
FROM counts QUALIFY rank <= 30
