SELECT count(*) FILTER (WHERE flag = 1) AS flagged, count(*) FILTER (WHERE flag = 1) = 0 AS ok FROM graph_users
