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
last AS (
  SELECT follower_uid, followee_uid, op FROM (
    SELECT *, row_number() OVER (PARTITION BY follower_uid, followee_uid ORDER BY msg_ts DESC, msg_offset DESC, msg_partition DESC) AS n
    FROM events) WHERE n = 1),
stored AS (SELECT DISTINCT follower_uid, followee_uid FROM graph_follows),
marked AS (
  SELECT l.followee_uid,
         CASE WHEN l.op = 'follow' AND s.follower_uid IS NULL THEN 1 ELSE 0 END AS added,
         CASE WHEN l.op = 'unfollow' AND s.follower_uid IS NOT NULL THEN 1 ELSE 0 END AS removed
  FROM last l LEFT JOIN stored s ON l.follower_uid = s.follower_uid AND l.followee_uid = s.followee_uid),
per_host AS (SELECT followee_uid, sum(added) AS added, sum(removed) AS removed FROM marked GROUP BY followee_uid)
SELECT followee_uid, CAST(added AS BIGINT) AS added, CAST(removed AS BIGINT) AS removed, CAST(added - removed AS BIGINT) AS net
FROM per_host WHERE added > 0 OR removed > 0
