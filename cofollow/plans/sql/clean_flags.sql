SELECT uid, last_active_ms, level, CASE WHEN flag = 1 THEN 0 ELSE flag END AS flag FROM graph_users
