-- Non-null cells per sheet and column.
WITH c AS (
  SELECT workbook, sheet, count(THEME) AS THEME, count(METRIC) AS METRIC, count(PERIOD_1) AS PERIOD_1,
         count(PERIOD_2) AS PERIOD_2, count(PERIOD_3) AS PERIOD_3, count(PERIOD_4) AS PERIOD_4, count(PERIOD_5) AS PERIOD_5,
         count(PERIOD_6) AS PERIOD_6, count(PERIOD_7) AS PERIOD_7, count(PERIOD_8) AS PERIOD_8, count(NOTES) AS NOTES
  FROM grant_sheets GROUP BY workbook, sheet
)
SELECT workbook, sheet, column_name, CAST(non_null AS BIGINT) AS non_null, non_null = 0 AS empty
FROM (UNPIVOT c ON THEME, METRIC, PERIOD_1, PERIOD_2, PERIOD_3, PERIOD_4, PERIOD_5, PERIOD_6, PERIOD_7, PERIOD_8, NOTES
      INTO NAME column_name VALUE non_null)
