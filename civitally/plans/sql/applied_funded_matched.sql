-- Applied and funded totals for categories present on both sides, rounded half to even.
-- {grant_totals}
SELECT workbook, programme, base_theme AS theme, metric,
  CAST(round_even(coalesce(sum(total) FILTER (WHERE stage = 'APPLIED'), 0.0), 0) AS BIGINT) AS applied,
  CAST(round_even(coalesce(sum(total) FILTER (WHERE stage = 'FUNDED'), 0.0), 0) AS BIGINT) AS funded
FROM staged GROUP BY ALL
HAVING count_if(stage = 'APPLIED') > 0 AND count_if(stage = 'FUNDED') > 0
