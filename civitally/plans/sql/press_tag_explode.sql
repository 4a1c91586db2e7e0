-- One row per kept region tag of each article in the window.
-- {press_articles}
SELECT article_id, source, strftime(news_date, '%Y-%m') AS month, unnest(regions) AS region FROM tagged
