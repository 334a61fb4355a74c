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
top AS (SELECT uid, candidate_uid, overlap FROM ranked WHERE rank <= 30),
per_seed AS (
  SELECT uid, count(*) AS n, min(overlap) AS lo, max(overlap) AS hi, sum(overlap) AS total
  FROM top GROUP BY uid),
by_length AS (
  SELECT CAST(coalesce(p.n, 0) AS INTEGER) AS list_length, count(*) AS seeds,
         coalesce(sum(p.n), 0) AS candidates, min(p.lo) AS min_overlap, max(p.hi) AS max_overlap,
         sum(p.total) AS total
  FROM seeds s LEFT JOIN per_seed p ON s.uid = p.uid
  GROUP BY 1)
SELECT list_length, seeds, seeds / sum(seeds) OVER () AS share, list_length >= 2 AS publishable,
       candidates, min_overlap, max_overlap,
       CASE WHEN candidates > 0 THEN total / candidates END AS mean_overlap
FROM by_length
