-- Month-by-region tag counts with a total.
-- {press_articles}
, exploded AS (SELECT strftime(news_date, '%Y-%m') AS month, unnest(regions) AS region FROM tagged)
SELECT month,
  CAST(count_if(region = 'International') AS BIGINT) AS International,
  CAST(count_if(region = 'Local') AS BIGINT) AS Local,
  CAST(count_if(region = 'National') AS BIGINT) AS National,
  CAST(count_if(region = 'Regional') AS BIGINT) AS Regional,
  CAST(count_if(region = 'Unknown') AS BIGINT) AS Unknown,
  CAST(count(*) AS BIGINT) AS Total
FROM exploded GROUP BY month
