WITH act AS (
  SELECT day, line->>'uid' AS uid, line->>'UnixtimeStamp' AS ts
  FROM activity_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
activity AS (
  SELECT day, uid, CAST(ts AS BIGINT) AS active_ms FROM act
  WHERE uid IS NOT NULL AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL)
SELECT day, uid, active_ms FROM activity
