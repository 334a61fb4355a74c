WITH window_lines AS (SELECT DISTINCT line, CAST(NULL AS VARCHAR) AS day FROM rating_lines WHERE day BETWEEN '20260102' AND '20260131'),
rat AS (
  SELECT day, line->>'uid' AS uid, line->>'rating' AS rating, line->>'timestamp' AS ts
  FROM window_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
ratings AS (
  SELECT day, uid, rating, CAST(ts AS BIGINT) AS rated_s FROM rat
  WHERE uid IS NOT NULL AND rating IS NOT NULL AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
latest AS (
  SELECT uid, rating, rated_s,
         row_number() OVER (PARTITION BY uid ORDER BY rated_s DESC, rating DESC) AS rank
  FROM ratings WHERE rating <> '0'),
top3 AS (SELECT * FROM latest WHERE rank <= 3),
rules AS (
  SELECT uid,
         count(*) = 3 AND bool_and(NOT contains(rating, 'C') AND NOT contains(rating, 'D')) AS three_b,
         count(*) = 3 AND bool_and(rank > 2 OR (NOT contains(rating, 'B') AND NOT contains(rating, 'C') AND NOT contains(rating, 'D'))) AS two_a
  FROM top3 GROUP BY uid),
qualified AS (
  SELECT u.uid FROM graph_users u JOIN rules r ON u.uid = r.uid
  WHERE (r.three_b AND u.level >= 15) OR (r.two_a AND u.level >= 4)),
flagged AS (
  SELECT u.uid, u.last_active_ms, u.level,
         CASE WHEN (r.three_b AND u.level >= 15) OR (r.two_a AND u.level >= 4) THEN 1 WHEN u.flag = 1 THEN 0 ELSE u.flag END AS flag
  FROM graph_users u LEFT JOIN rules r ON u.uid = r.uid),
edges AS (SELECT DISTINCT follower_uid, followee_uid FROM graph_follows),
active AS (SELECT uid FROM flagged WHERE last_active_ms >= 1769385600000),
seeds AS (SELECT uid FROM flagged WHERE last_active_ms >= 1769385600000 AND level >= 4),
cands AS (SELECT uid FROM flagged WHERE last_active_ms >= 1769385600000 AND level >= 4 AND flag = 1),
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
top AS (SELECT uid, candidate_uid, overlap, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 30)
SELECT uid, candidate_uid, overlap, rank FROM top
