-- Engagements per named school with the register's ward.
-- {activity_lists}
, names AS (SELECT unnest(school_items) AS school_name FROM parsed),
counts AS (SELECT school_name, CAST(count(*) AS BIGINT) AS count_of_engagements FROM names WHERE school_name IS NOT NULL GROUP BY 1)
SELECT c.school_name, c.count_of_engagements, s.ward_name, s.ward_code
FROM counts c LEFT JOIN schools s ON c.school_name = s.school_name
