-- Medium counts ranked largest first, ties by medium.
-- {press_articles}
SELECT CAST(row_number() OVER (ORDER BY count DESC, medium) AS INTEGER) AS position, medium, count FROM (
  SELECT fixed_medium AS medium, CAST(count(news_headline) AS BIGINT) AS count
  FROM windowed WHERE fixed_medium IS NOT NULL GROUP BY fixed_medium)
