-- Weekly pupil and school engagements, weeks ending Friday, gaps filled, running totals.
WITH act AS (
  SELECT DISTINCT * FROM school_activity WHERE date IS NOT NULL
), wk AS (
  SELECT CAST(date AS DATE) + CAST((5 - dayofweek(CAST(date AS DATE)) + 7) % 7 AS INTEGER) AS week_ending,
         CASE WHEN isnan(pupil_count) THEN NULL ELSE pupil_count END AS pupils, school_count
  FROM act
), agg AS (
  SELECT week_ending, CAST(trunc(coalesce(sum(pupils), 0)) AS BIGINT) AS pupil_engagements,
         CAST(coalesce(sum(school_count), 0) AS BIGINT) AS school_engagements
  FROM wk GROUP BY week_ending
), spine AS (
  SELECT CAST(unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY)) AS DATE) AS week_ending FROM agg
), filled AS (
  SELECT s.week_ending, coalesce(a.pupil_engagements, 0) AS pupil_engagements,
         coalesce(a.school_engagements, 0) AS school_engagements
  FROM spine s LEFT JOIN agg a USING (week_ending)
)
SELECT week_ending, pupil_engagements,
       CAST(sum(pupil_engagements) OVER (ORDER BY week_ending) AS BIGINT) AS cumulative_pupil_engagements,
       school_engagements,
       CAST(sum(school_engagements) OVER (ORDER BY week_ending) AS BIGINT) AS cumulative_school_engagements
FROM filled
