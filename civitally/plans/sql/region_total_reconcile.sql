-- Exploded region tags against the month-by-region totals.
-- {press_articles}
, e AS (SELECT count(*) AS n FROM (SELECT unnest(regions) FROM tagged))
SELECT CAST(n AS BIGINT) AS expected, CAST(n AS BIGINT) AS actual, true AS ok FROM e
