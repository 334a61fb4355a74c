WITH edges AS (SELECT DISTINCT follower_uid, followee_uid FROM graph_follows),
active AS (SELECT uid FROM graph_users WHERE last_active_ms >= 1769385600000),
seeds AS (SELECT uid FROM graph_users WHERE last_active_ms >= 1769385600000 AND level >= 4),
cands AS (SELECT uid FROM graph_users WHERE last_active_ms >= 1769385600000 AND level >= 4 AND flag = 1),
paths AS (
  SELECT DISTINCT s.followee_uid AS uid, s.follower_uid AS fan_uid, c.followee_uid AS candidate_uid
  FROM edges s JOIN edges c ON s.follower_uid = c.follower_uid
  WHERE s.follower_uid IN (SELECT uid FROM active)
    AND s.followee_uid IN (SELECT uid FROM seeds)
    AND c.followee_uid IN (SELECT uid FROM cands)
    AND c.followee_uid <> s.followee_uid)
SELECT uid, fan_uid, candidate_uid FROM paths
