-- Every sheet row with its programme, first failing reason, junk cells and acceptance.
WITH c AS (
  SELECT workbook, sheet, row_num, THEME, METRIC,
    replace(lower(regexp_replace(replace(sheet, ' 2024', ''), '\s+$', '')), ' ', '_') AS programme,
    (SELECT count(*) FROM (SELECT unnest([PERIOD_1, PERIOD_2, PERIOD_3, PERIOD_4, PERIOD_5, PERIOD_6, PERIOD_7, PERIOD_8]) AS x)
     WHERE x IS NOT NULL AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS junk
  FROM grant_sheets
), r AS (
  SELECT *, CASE WHEN THEME IS NULL AND METRIC IS NULL THEN 'blank' WHEN THEME IS NULL THEN 'no_theme'
    WHEN METRIC IS NULL THEN 'no_metric'
    WHEN programme NOT IN ('spark', 'build_project', 'kindle', 'build_revenue', 'flourish', 'keystone') THEN 'unknown_programme'
    WHEN junk > 0 THEN 'junk_value' END AS reason
  FROM c
)
SELECT workbook, sheet, row_num, programme, reason, CAST(junk AS INTEGER) AS junk_cells,
       reason IS NULL OR reason = 'junk_value' AS accepted
FROM r
