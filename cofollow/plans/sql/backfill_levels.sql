WITH split AS (SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines),
fields AS (SELECT day, trim(p[2], ' ') AS uid, trim(p[4], ' ') AS lv, p[6] AS up FROM split WHERE len(p) = 8),
updates AS (
  SELECT day, uid, CAST(lv AS INTEGER) AS level, strptime(up, '%Y-%m-%d %H:%M:%S') AS updated_at FROM fields
  WHERE uid <> '' AND regexp_full_match(lv, '-?[0-9]+') AND TRY_CAST(lv AS INTEGER) IS NOT NULL
    AND regexp_full_match(up, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(up, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
kept AS (SELECT * FROM updates WHERE day BETWEEN '20260129' AND '20260131' AND updated_at >= CAST(strptime(day, '%Y%m%d') AS TIMESTAMP)),
best AS (SELECT uid, level FROM (
  SELECT uid, level, row_number() OVER (PARTITION BY uid ORDER BY day DESC, updated_at DESC, level DESC) AS n FROM kept) WHERE n = 1)
SELECT coalesce(u.uid, b.uid) AS uid, u.last_active_ms, coalesce(b.level, u.level) AS level, u.flag
FROM graph_users u FULL OUTER JOIN best b ON u.uid = b.uid
