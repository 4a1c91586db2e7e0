-- Articles on both feeds with per-field agreement.
-- {press_articles}
SELECT f.article_id, a.news_date AS archive_news_date,
  f.news_date IS NOT DISTINCT FROM a.news_date AS same_date,
  f.outlet IS NOT DISTINCT FROM a.outlet AS same_outlet,
  f.medium IS NOT DISTINCT FROM a.medium AS same_medium,
  f.news_headline IS NOT DISTINCT FROM a.news_headline AS same_headline,
  f.custom_tags IS NOT DISTINCT FROM a.custom_tags AS same_tags,
  f.audience_reach IS NOT DISTINCT FROM a.audience_reach AS same_reach
FROM feed_latest f JOIN (SELECT DISTINCT * FROM press_archive) a ON f.article_id = a.article_id
