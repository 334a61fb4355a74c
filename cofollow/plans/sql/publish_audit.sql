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
    AND c.followee_uid <> s.followee_uid),
pairs AS (SELECT uid, candidate_uid, count(*) AS overlap FROM paths GROUP BY uid, candidate_uid),
ranked AS (
  SELECT uid, candidate_uid, overlap,
         row_number() OVER (PARTITION BY uid ORDER BY overlap DESC, candidate_uid) AS rank
  FROM pairs WHERE overlap > 2),
top AS (SELECT uid, candidate_uid, overlap, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 30),
lists AS (SELECT uid, list(candidate_uid ORDER BY rank) AS items FROM top GROUP BY uid),
published AS (SELECT 'cache:guide:recommend:friends:' || uid AS key FROM lists WHERE len(items) >= 2),
snapshot AS (SELECT key, items, CAST(expires_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS expires_at FROM served_lists),
actions AS (
  SELECT coalesce(s.key, p.key) AS key,
         CASE WHEN p.key IS NOT NULL AND s.expires_at > TIMESTAMP '2026-02-01 04:00:00' THEN 'replaced'
              WHEN p.key IS NOT NULL THEN 'written'
              WHEN s.expires_at > TIMESTAMP '2026-02-01 04:00:00' THEN 'kept'
              ELSE 'expired' END AS action
  FROM snapshot s FULL OUTER JOIN published p ON s.key = p.key)
SELECT regexp_extract(key, '^(.*:)', 1) AS prefix, action, count(*) AS keys FROM actions GROUP BY 1, 2
