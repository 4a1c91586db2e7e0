WITH feed_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) AS rn FROM press_feed
  ) WHERE rn = 1
), articles AS (
  SELECT 'feed' AS source, article_id, news_date, outlet, medium, news_headline, custom_tags, uv, audience_reach
  FROM feed_latest
  UNION ALL
  SELECT 'archive', article_id, news_date, outlet, medium, news_headline, custom_tags, NULL, audience_reach
  FROM (SELECT DISTINCT * FROM press_archive)
), windowed AS (
  SELECT *, CASE medium WHEN 'Newspaper' THEN 'Print' WHEN 'Magazine' THEN 'Print' WHEN 'Broadcat' THEN 'Broadcast'
              WHEN 'Pdf' THEN 'Online' WHEN 'Online ' THEN 'Online' WHEN 'Onine' THEN 'Online'
              WHEN 'Newletter' THEN 'Newsletter' ELSE medium END AS fixed_medium
  FROM articles
  WHERE news_date BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
), tagged AS (
  SELECT *, list_filter(CASE WHEN custom_tags IS NULL THEN ['Unknown']
                             ELSE list_transform(string_split(custom_tags, ';'), lambda x: trim(x)) END,
                        lambda x: x IN ('International', 'National', 'Regional', 'Local', 'Unknown')) AS regions
  FROM windowed
)
