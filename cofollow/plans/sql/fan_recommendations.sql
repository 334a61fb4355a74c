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
passed AS (
  SELECT f.follower_uid AS uid, t.candidate_uid, t.overlap
  FROM edges f JOIN top t ON t.uid = f.followee_uid
  WHERE f.follower_uid IN (SELECT uid FROM active) AND t.candidate_uid <> f.follower_uid
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.follower_uid = f.follower_uid AND e.followee_uid = t.candidate_uid)),
scores AS (SELECT uid, candidate_uid, CAST(sum(overlap) AS BIGINT) AS score, CAST(count(*) AS INTEGER) AS sources FROM passed GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, candidate_uid) AS INTEGER) AS rank FROM scores)
WHERE rank <= 30
