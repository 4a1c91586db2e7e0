-- First and last engagement date, engagements and distinct weeks per named school.
-- {activity_lists}
, items AS (SELECT CAST(date AS DATE) AS d, unnest(school_items) AS school_name FROM parsed WHERE date IS NOT NULL)
SELECT school_name, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS BIGINT) AS engagements,
       CAST(count(DISTINCT d + CAST((5 - dayofweek(d) + 7) % 7 AS INTEGER)) AS BIGINT) AS weeks_active
FROM items WHERE school_name IS NOT NULL GROUP BY school_name
