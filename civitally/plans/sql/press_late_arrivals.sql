-- Late arrivals per publication month, first delivery of each article.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at) AS rn FROM press_feed) WHERE rn = 1
)
SELECT strftime(news_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS articles,
       CAST(count_if(epoch_us(ingested_at) - epoch_us(news_date) > 7 * 86400000000) AS BIGINT) AS late,
       max(epoch_us(ingested_at) - epoch_us(news_date)) / 86400000000.0 AS max_delay_days
FROM first WHERE news_date IS NOT NULL GROUP BY 1
