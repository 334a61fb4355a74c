WITH days AS (SELECT DISTINCT day, CAST(strptime(day, '%Y%m%d') AS DATE) AS d FROM activity_lines),
bounds AS (SELECT day, d - CAST(dayofweek(d) + 6 AS INTEGER) AS s, d - CAST(dayofweek(d) AS INTEGER) AS e FROM days)
SELECT day, epoch_ms(CAST(s AS TIMESTAMP)) AS start_ms,
       (CAST(epoch(CAST(e AS TIMESTAMP)) AS BIGINT) + 86399) * 1000 AS end_ms,
       strftime(s, '%Y%m%d') AS label
FROM bounds
