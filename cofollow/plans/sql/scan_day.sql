SELECT 'activity' AS source, day, line FROM activity_lines WHERE day = '20260131'
UNION ALL SELECT 'rating' AS source, day, line FROM rating_lines WHERE day = '20260131'
UNION ALL SELECT 'level' AS source, day, line FROM level_lines WHERE day = '20260131'
