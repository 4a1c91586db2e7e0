-- Articles and headlines per month and repaired medium.
-- {press_articles}
SELECT CAST(date_trunc('month', news_date) AS DATE) AS month, fixed_medium AS medium,
       CAST(count(*) AS BIGINT) AS articles, CAST(count(news_headline) AS BIGINT) AS headlines
FROM windowed WHERE fixed_medium IS NOT NULL GROUP BY 1, 2
