WITH split AS (SELECT day, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM level_lines)
SELECT day, p[1] AS f1, p[2] AS f2, p[3] AS f3, p[4] AS f4, p[5] AS f5, p[6] AS f6, p[7] AS f7, p[8] AS f8
FROM split WHERE len(p) = 8
