-- Engagements with running total and audience change per account and platform week.
WITH s AS (SELECT DISTINCT * FROM social_weekly)
SELECT account, platform, week_ending, engagements_total AS engagements,
  CAST(coalesce(sum(engagements_total) OVER (PARTITION BY account, platform ORDER BY week_ending), 0) AS BIGINT) AS cumulative_engagements,
  audience_last,
  audience_last - lag(audience_last) OVER (PARTITION BY account, platform ORDER BY week_ending) AS audience_change
FROM s
