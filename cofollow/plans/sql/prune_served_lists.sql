WITH eligible AS (SELECT list(uid) AS uids FROM graph_users WHERE last_active_ms >= 1769385600000 AND level >= 4 AND flag = 1),
live AS (
  SELECT DISTINCT key, items, CAST(expires_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS expires_at,
         starts_with(key, 'cache:guide:recommend:friends:') AS is_list
  FROM served_lists WHERE expires_at > TIMESTAMPTZ '2026-02-01 04:00:00+00'),
pruned AS (
  SELECT key, CASE WHEN is_list THEN list_filter(items, lambda x: list_contains(uids, x)) ELSE items END AS items, expires_at, is_list
  FROM live, eligible)
SELECT key, items, expires_at FROM pruned WHERE NOT is_list OR len(items) >= 2
