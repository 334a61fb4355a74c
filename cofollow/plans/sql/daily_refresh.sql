WITH act AS (
  SELECT day, line->>'uid' AS uid, line->>'UnixtimeStamp' AS ts
  FROM activity_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
activity AS (
  SELECT day, uid, CAST(ts AS BIGINT) AS active_ms FROM act
  WHERE uid IS NOT NULL AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
split AS (SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines),
fields AS (SELECT day, trim(p[2], ' ') AS uid, trim(p[4], ' ') AS lv, p[6] AS up FROM split WHERE len(p) = 8),
updates AS (
  SELECT day, uid, CAST(lv AS INTEGER) AS level, strptime(up, '%Y-%m-%d %H:%M:%S') AS updated_at FROM fields
  WHERE uid <> '' AND regexp_full_match(lv, '-?[0-9]+') AND TRY_CAST(lv AS INTEGER) IS NOT NULL
    AND regexp_full_match(up, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(up, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
batch AS (SELECT uid, max(active_ms) AS m FROM activity WHERE day = '20260131' GROUP BY uid),
kept AS (SELECT * FROM updates WHERE day = '20260131' AND updated_at >= TIMESTAMP '2026-01-31 00:00:00'),
best AS (SELECT uid, level FROM (
  SELECT uid, level, row_number() OVER (PARTITION BY uid ORDER BY updated_at DESC, level DESC) AS n FROM kept) WHERE n = 1),
ids AS (SELECT uid FROM graph_users UNION SELECT uid FROM batch UNION SELECT uid FROM best)
SELECT i.uid, coalesce(b.m, u.last_active_ms) AS last_active_ms, coalesce(l.level, u.level) AS level, u.flag
FROM ids i LEFT JOIN graph_users u ON i.uid = u.uid LEFT JOIN batch b ON i.uid = b.uid LEFT JOIN best l ON i.uid = l.uid
