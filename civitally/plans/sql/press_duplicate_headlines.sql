-- Headline keys carried by two or more distinct articles.
-- {press_articles}
, k AS (
  SELECT article_id, outlet, news_date,
         nullif(lower(trim(regexp_replace(news_headline, '\s+', ' ', 'g'))), '') AS headline_key
  FROM articles
)
SELECT headline_key, CAST(count(DISTINCT article_id) AS BIGINT) AS articles, CAST(count(DISTINCT outlet) AS BIGINT) AS outlets,
       min(news_date) AS first_date
FROM k WHERE headline_key IS NOT NULL GROUP BY headline_key HAVING count(DISTINCT article_id) >= 2
