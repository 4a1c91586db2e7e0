-- Every row of both feeds inside the reporting window, columns matched by name.
SELECT 'feed' AS source, article_id, news_date, ingested_at, outlet, medium, news_headline, custom_tags, uv, audience_reach,
       CAST(NULL AS VARCHAR) AS source_note
FROM press_feed WHERE news_date BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
UNION ALL
SELECT 'archive', article_id, news_date, CAST(NULL AS TIMESTAMP), outlet, medium, news_headline, custom_tags, CAST(NULL AS DOUBLE),
       audience_reach, source_note
FROM press_archive WHERE news_date BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
