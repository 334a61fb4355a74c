WITH split AS (SELECT shard, string_split(line, chr(9)) AS p FROM list_lines)
SELECT shard, p[1] AS uid, string_split(p[2], ',') AS candidates FROM split WHERE len(p) = 2
