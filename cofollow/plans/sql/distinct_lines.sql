SELECT DISTINCT line FROM rating_lines WHERE day BETWEEN '20260102' AND '20260131'
