WITH split AS (SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines),
fields AS (SELECT day, trim(p[2], ' ') AS uid, trim(p[4], ' ') AS lv, p[6] AS up FROM split WHERE len(p) = 8),
updates AS (
  SELECT day, uid, CAST(lv AS INTEGER) AS level, strptime(up, '%Y-%m-%d %H:%M:%S') AS updated_at FROM fields
  WHERE uid <> '' AND regexp_full_match(lv, '-?[0-9]+') AND TRY_CAST(lv AS INTEGER) IS NOT NULL
    AND regexp_full_match(up, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(up, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT uid, level, updated_at FROM updates WHERE day = '20260131' AND updated_at >= TIMESTAMP '2026-01-31 00:00:00'
