WITH msgs AS (SELECT DISTINCT msg_partition, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS msg_ts, msg_value FROM relation_messages),
decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS v FROM msgs
  WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0),
records AS (
  SELECT msg_partition, msg_offset, msg_ts, v->>'type' AS type, v->>'followeruid' AS follower_uid, v->>'followuid' AS followee_uid
  FROM decoded WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
steps AS (
  SELECT follower_uid, followee_uid, msg_ts AS moment, msg_offset, msg_partition, type = 'user_relation_follow' AS follows
  FROM records
  WHERE type IN ('user_relation_follow', 'user_relation_unfollow') AND follower_uid <> '' AND followee_uid <> ''
  UNION ALL SELECT DISTINCT follower_uid, followee_uid, NULL, NULL, NULL, true FROM graph_follows),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY follower_uid, followee_uid ORDER BY moment NULLS FIRST, msg_offset, msg_partition) AS n FROM steps),
changes AS (
  SELECT s.* FROM ordered s LEFT JOIN ordered b ON s.follower_uid = b.follower_uid AND s.followee_uid = b.followee_uid AND s.n = b.n + 1
  WHERE s.follows <> coalesce(b.follows, false)),
ends AS (SELECT follower_uid, followee_uid, moment, n FROM changes WHERE NOT follows),
begins AS (
  SELECT *, row_number() OVER (PARTITION BY follower_uid, followee_uid ORDER BY n) AS period FROM changes WHERE follows)
SELECT b.follower_uid, b.followee_uid, b.period, b.moment AS followed_at, e.moment AS unfollowed_at
FROM begins b ASOF LEFT JOIN ends e ON b.follower_uid = e.follower_uid AND b.followee_uid = e.followee_uid AND b.n < e.n
