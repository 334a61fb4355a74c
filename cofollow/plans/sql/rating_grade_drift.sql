WITH window_lines AS (SELECT DISTINCT line FROM rating_lines WHERE day BETWEEN '20260102' AND '20260131'),
rat AS (
  SELECT line->>'uid' AS uid, line->>'rating' AS rating, line->>'timestamp' AS ts
  FROM window_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
graded AS (
  SELECT uid, rating, CAST(ts AS BIGINT) AS rated_s FROM rat
  WHERE uid IS NOT NULL AND rating IS NOT NULL AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL
    AND rating <> '0'),
levels AS (SELECT uid, max(level) AS level FROM graph_users GROUP BY uid),
rows AS (
  SELECT CASE WHEN g.rated_s BETWEEN -62135596800 AND 253402300799
              THEN CAST(date_trunc('week', to_timestamp(g.rated_s)) AS DATE) END AS week_start,
         CASE WHEN l.level IS NULL THEN 'unknown' WHEN l.level >= 15 THEN '15+'
              WHEN l.level >= 4 THEN '4-14' ELSE 'below 4' END AS level_band,
         g.rating, g.uid
  FROM graded g LEFT JOIN levels l ON g.uid = l.uid)
SELECT week_start, level_band, rating, count(*) AS ratings, count(DISTINCT uid) AS hosts,
       rating IN ('S', 'A', 'B', 'C', 'D') AS standard,
       NOT contains(rating, 'C') AND NOT contains(rating, 'D') AS avoids_c_d,
       NOT contains(rating, 'B') AND NOT contains(rating, 'C') AND NOT contains(rating, 'D') AS avoids_b_c_d
FROM rows GROUP BY week_start, level_band, rating
