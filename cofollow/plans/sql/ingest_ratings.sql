WITH rat AS (
  SELECT day, line->>'uid' AS uid, line->>'rating' AS rating, line->>'timestamp' AS ts
  FROM rating_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
ratings AS (
  SELECT day, uid, rating, CAST(ts AS BIGINT) AS rated_s FROM rat
  WHERE uid IS NOT NULL AND rating IS NOT NULL AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL)
SELECT day, uid, rating, rated_s FROM ratings
