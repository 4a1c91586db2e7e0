-- Articles per outlet and month with the outlet's running total.
-- {press_articles}
, m AS (
  SELECT outlet, CAST(date_trunc('month', news_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS articles
  FROM articles WHERE news_date IS NOT NULL GROUP BY 1, 2
)
SELECT outlet, month, articles, CAST(sum(articles) OVER (PARTITION BY outlet ORDER BY month) AS BIGINT) AS running_articles FROM m
