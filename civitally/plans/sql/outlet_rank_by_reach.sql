-- Top ten outlets per month by total reach.
-- {press_articles}
, r AS (
  SELECT strftime(news_date, '%Y-%m') AS month, outlet,
         coalesce(sum(CASE WHEN isnan(audience_reach) THEN NULL ELSE audience_reach END), 0.0) AS reach
  FROM articles WHERE news_date IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY reach DESC, outlet) AS INTEGER) AS rank, outlet, reach FROM r
)
SELECT * FROM ranked WHERE rank <= 10
