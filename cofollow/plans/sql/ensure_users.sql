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
ids AS (SELECT follower_uid AS uid FROM events WHERE op = 'follow' UNION SELECT followee_uid FROM events WHERE op = 'follow')
SELECT uid, last_active_ms, level, flag FROM graph_users
UNION ALL
SELECT uid, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM ids WHERE uid NOT IN (SELECT uid FROM graph_users)
