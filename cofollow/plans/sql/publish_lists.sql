WITH split AS (SELECT shard, line, string_split(line, chr(9)) AS p FROM list_lines),
lists AS (SELECT shard, line, p[1] AS uid, string_split(p[2], ',') AS items FROM split WHERE len(p) = 2),
pub AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY shard DESC, line DESC) AS n FROM lists WHERE len(items) >= 2)
SELECT 'cache:guide:recommend:friends:' || uid AS key, items, CAST(2592000 AS INTEGER) AS ttl_seconds FROM pub WHERE n = 1
