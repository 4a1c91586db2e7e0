-- Week labels in the dashboard's date styles.
WITH act AS (SELECT DISTINCT * FROM school_activity WHERE date IS NOT NULL),
wk AS (SELECT DISTINCT CAST(date AS DATE) + CAST((5 - dayofweek(CAST(date AS DATE)) + 7) % 7 AS INTEGER) AS w FROM act),
spine AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_ending FROM wk)
SELECT week_ending, strftime(week_ending, '%Y-%m-%d') AS iso, strftime(week_ending, '%-d %B %Y') AS long,
  CAST(day(week_ending) AS VARCHAR) || CASE WHEN day(week_ending) % 100 BETWEEN 11 AND 13 THEN 'th'
    WHEN day(week_ending) % 10 = 1 THEN 'st' WHEN day(week_ending) % 10 = 2 THEN 'nd' WHEN day(week_ending) % 10 = 3 THEN 'rd'
    ELSE 'th' END || ' ' || strftime(week_ending, '%b %Y') AS ordinal,
  strftime(week_ending, '%b %Y') AS month_year, strftime(week_ending, '%Y') AS year
FROM spine
