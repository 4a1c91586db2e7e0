-- One row per school named in each activity; empty and missing lists give one null row.
-- {activity_lists}
SELECT activity_id, date, CASE WHEN isnan(pupil_count) THEN NULL ELSE pupil_count END AS pupil_count,
       CAST(pos AS INTEGER) AS position, school_items[pos] AS school_name
FROM parsed, (SELECT unnest(range(1, 1000)) AS pos) p WHERE pos <= len(school_items)
UNION ALL
SELECT activity_id, date, CASE WHEN isnan(pupil_count) THEN NULL ELSE pupil_count END, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM parsed WHERE len(school_items) = 0
