WITH days AS (
  SELECT DISTINCT day FROM (SELECT day FROM activity_lines UNION ALL SELECT day FROM rating_lines UNION ALL SELECT day FROM level_lines)),
dated AS (SELECT day, CAST(strptime(day, '%Y%m%d') AS DATE) AS d FROM days)
SELECT day, d - 1 AS prev_day, CAST(date_trunc('week', d) AS DATE) AS week_start,
       CAST(date_trunc('week', d) AS DATE) + 6 AS week_end, CAST(date_trunc('month', d) AS DATE) AS month_start,
       last_day(d) AS month_end, d - 7 AS days_before, d + 7 AS days_after
FROM dated
