SELECT DISTINCT followee_uid AS uid, follower_uid AS fan_uid FROM graph_follows
WHERE followee_uid IN (SELECT uid FROM graph_users WHERE last_active_ms >= 1769385600000 AND level >= 4)
