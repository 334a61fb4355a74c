WITH split AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines),
fields AS (SELECT trim(p[2], ' ') AS uid, trim(p[4], ' ') AS lv, p[6] AS up FROM split WHERE len(p) = 8),
updates AS (
  SELECT uid, CAST(lv AS INTEGER) AS level, strptime(up, '%Y-%m-%d %H:%M:%S') AS updated_at FROM fields
  WHERE uid <> '' AND regexp_full_match(lv, '-?[0-9]+') AND TRY_CAST(lv AS INTEGER) IS NOT NULL
    AND regexp_full_match(up, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(up, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
points AS (SELECT uid, updated_at, max(level) AS level FROM updates GROUP BY uid, updated_at),
-- A point starts a period unless the nearest earlier point of the uid has the same level.
starts AS (
  SELECT p.* FROM points p ASOF LEFT JOIN points q ON p.uid = q.uid AND p.updated_at > q.updated_at
  WHERE q.level IS DISTINCT FROM p.level)
SELECT s.uid, s.level, s.updated_at AS valid_from, n.updated_at AS valid_to
FROM starts s ASOF LEFT JOIN starts n ON s.uid = n.uid AND s.updated_at < n.updated_at
