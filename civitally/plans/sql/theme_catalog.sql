-- Distinct cleaned themes per programme with row and distinct metric counts.
-- {grant_totals}
SELECT workbook, programme, theme, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT metric) AS BIGINT) AS metrics
FROM totals WHERE theme IS NOT NULL GROUP BY ALL
