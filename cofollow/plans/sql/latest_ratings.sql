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
  WHERE (r.three_b AND u.level >= 15) OR (r.two_a AND u.level >= 4))
SELECT uid, CAST(rank AS INTEGER) AS rank, rating, rated_s FROM top3
