WITH act AS (
  SELECT day, line->>'uid' AS uid, line->>'UnixtimeStamp' AS ts
  FROM activity_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
activity AS (
  SELECT day, uid, CAST(ts AS BIGINT) AS active_ms FROM act
  WHERE uid IS NOT NULL AND uid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
batch AS (SELECT uid, max(active_ms) AS m FROM activity WHERE day = '20260131' GROUP BY uid)
SELECT coalesce(u.uid, b.uid) AS uid, coalesce(b.m, u.last_active_ms) AS last_active_ms, u.level, u.flag
FROM graph_users u FULL OUTER JOIN batch b ON u.uid = b.uid
