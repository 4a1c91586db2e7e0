-- Weekly volunteer shifts and hours, gaps filled, running totals.
WITH v AS (SELECT DISTINCT * FROM volunteer_shifts), wk AS (
  SELECT date + CAST((5 - dayofweek(date) + 7) % 7 AS INTEGER) AS week_ending, * FROM v
), agg AS (
  SELECT week_ending, coalesce(sum(volunteer_shifts), 0) AS shifts, coalesce(sum(volunteer_hours), 0.0) AS hours,
         coalesce(sum(volunteer_event_shifts), 0) AS event_shifts, coalesce(sum(volunteer_event_hours), 0.0) AS event_hours
  FROM wk GROUP BY week_ending
), spine AS (
  SELECT CAST(unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY)) AS DATE) AS week_ending FROM agg
), f AS (
  SELECT s.week_ending, coalesce(shifts, 0) AS shifts, coalesce(hours, 0.0) AS hours, coalesce(event_shifts, 0) AS event_shifts,
         coalesce(event_hours, 0.0) AS event_hours
  FROM spine s LEFT JOIN agg USING (week_ending)
)
SELECT week_ending, CAST(shifts AS BIGINT) AS shifts, CAST(hours AS DOUBLE) AS hours, CAST(event_shifts AS BIGINT) AS event_shifts,
       CAST(event_hours AS DOUBLE) AS event_hours,
       CAST(sum(shifts) OVER (ORDER BY week_ending) AS BIGINT) AS cumulative_shifts,
       CAST(sum(hours) OVER (ORDER BY week_ending) AS DOUBLE) AS cumulative_hours
FROM f
