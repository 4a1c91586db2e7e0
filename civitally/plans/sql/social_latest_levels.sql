-- Sum of each account's latest follower level per platform, beside the sum over all weeks.
WITH s AS (SELECT DISTINCT * FROM social_weekly), latest AS (
  SELECT platform, arg_max(audience_last, week_ending) AS lvl FROM s WHERE audience_last IS NOT NULL GROUP BY account, platform
)
SELECT p.platform, CAST(coalesce(l.accounts, 0) AS BIGINT) AS accounts, CAST(coalesce(l.total, 0) AS BIGINT) AS audience_last_latest,
       CAST(p.summed AS BIGINT) AS audience_last_summed
FROM (SELECT platform, coalesce(sum(audience_last), 0) AS summed FROM s GROUP BY platform) p
LEFT JOIN (SELECT platform, count(*) AS accounts, sum(lvl) AS total FROM latest GROUP BY platform) l USING (platform)
