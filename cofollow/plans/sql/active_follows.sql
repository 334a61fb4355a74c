SELECT DISTINCT follower_uid, followee_uid FROM graph_follows
WHERE follower_uid IN (SELECT uid FROM graph_users WHERE last_active_ms >= 1769385600000)
