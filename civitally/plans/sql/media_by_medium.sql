-- Articles with a headline per repaired medium inside the reporting window.
-- {press_articles}
SELECT fixed_medium AS medium, CAST(count(news_headline) AS BIGINT) AS count
FROM windowed WHERE fixed_medium IS NOT NULL GROUP BY fixed_medium
