-- Applied and funded totals per programme and staged theme; a missing side is 0.
-- {grant_totals}
SELECT workbook, programme, base_theme AS theme, metric,
  coalesce(sum(total) FILTER (WHERE stage = 'APPLIED'), 0.0) AS applied,
  coalesce(sum(total) FILTER (WHERE stage = 'FUNDED'), 0.0) AS funded
FROM staged GROUP BY ALL
