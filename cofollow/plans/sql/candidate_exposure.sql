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
sized AS (SELECT uid, candidate_uid, overlap, rank, count(*) OVER (PARTITION BY uid) AS n FROM top)
SELECT candidate_uid, count(*) AS lists, count_if(n >= 2) AS served_lists, count_if(rank = 1) AS rank_one,
       min(rank) AS best_rank, sum(rank) / count(*) AS mean_rank, max(overlap) AS max_overlap
FROM sized GROUP BY candidate_uid
