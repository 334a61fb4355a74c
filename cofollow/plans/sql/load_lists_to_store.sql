WITH split AS (SELECT shard, line, string_split(line, chr(9)) AS p FROM list_lines WHERE shard BETWEEN 0 AND 19),
parsed AS (SELECT shard, line, p[1] AS uid, string_split(p[2], ',') AS items FROM split WHERE len(p) = 2),
ranked_lines AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY shard DESC, line DESC) AS n FROM parsed WHERE len(items) >= 2),
lists AS (SELECT uid, items FROM ranked_lines WHERE n = 1),
published AS (SELECT 'cache:guide:recommend:friends:' || uid AS key, items FROM lists WHERE len(items) >= 2),
snapshot AS (SELECT key, items, CAST(expires_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS expires_at FROM served_lists)
SELECT key, items, expires_at FROM snapshot
WHERE expires_at > TIMESTAMP '2026-02-01 04:00:00' AND key NOT IN (SELECT key FROM published)
UNION ALL
SELECT key, items, TIMESTAMP '2026-02-01 04:00:00' + INTERVAL 2592000 SECOND AS expires_at FROM published
