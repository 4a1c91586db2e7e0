-- Twelve press headline figures.
-- {press_articles}
, m AS (
  SELECT count(news_headline) AS media,
         max(CASE WHEN isnan(uv) THEN NULL ELSE uv END) AS uv_max,
         max(CASE WHEN isnan(audience_reach) THEN NULL ELSE audience_reach END) AS reach_max,
         coalesce(sum(CASE WHEN isnan(audience_reach) THEN NULL ELSE audience_reach END), 0) AS reach_sum,
         coalesce(sum(CASE WHEN isnan(uv) THEN NULL ELSE uv END), 0) AS uv_sum
  FROM tagged
), r AS (
  SELECT count_if(region = 'Local') AS l, count_if(region = 'Regional') AS rg, count_if(region = 'National') AS n,
         count_if(region = 'International') AS i, count_if(region = 'Unknown') AS u
  FROM (SELECT unnest(regions) AS region FROM tagged)
)
SELECT title, CAST(value AS BIGINT) AS value FROM (
  SELECT 'Total media' AS title, media AS value FROM m
  UNION ALL SELECT 'UV Max', trunc(uv_max) FROM m
  UNION ALL SELECT 'Reach', trunc(reach_max) FROM m
  UNION ALL SELECT 'Total media - Local', l FROM r
  UNION ALL SELECT 'Total media - Regional', rg FROM r
  UNION ALL SELECT 'Total media - National', n FROM r
  UNION ALL SELECT 'Total media - International', i FROM r
  UNION ALL SELECT 'Total media - Unknown', u FROM r
  UNION ALL SELECT 'Total audience reach', trunc(reach_sum) FROM m
  UNION ALL SELECT 'Total unique views', trunc(uv_sum) FROM m
  UNION ALL SELECT 'Total estimated circulation', trunc(reach_sum) + trunc(uv_sum) FROM m
  UNION ALL SELECT 'Total editorial articles', 2172
)
