SELECT uid, last_active_ms, level, flag FROM graph_users WHERE last_active_ms >= 1769385600000 AND level >= 4
