-- Volunteer headline figures as title and value rows.
WITH v AS (SELECT DISTINCT * FROM volunteer_shifts)
SELECT 'Total confirmed volunteers' AS title, CAST(1008 AS DOUBLE) AS value
UNION ALL SELECT 'Total volunteer shifts completed', CAST(coalesce(sum(volunteer_shifts), 0) AS DOUBLE) FROM v
UNION ALL SELECT 'Total volunteer hours completed', CAST(coalesce(sum(volunteer_hours), 0) AS DOUBLE) FROM v
