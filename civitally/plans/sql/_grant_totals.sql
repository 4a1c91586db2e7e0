WITH grant_rows AS (
  SELECT * FROM grant_sheets WHERE NOT (THEME IS NULL AND METRIC IS NULL)
), grant_cells AS (
  UNPIVOT (SELECT workbook, sheet, row_num, PERIOD_1, PERIOD_2, PERIOD_3, PERIOD_4, PERIOD_5, PERIOD_6, PERIOD_7, PERIOD_8
           FROM grant_rows)
  ON PERIOD_1, PERIOD_2, PERIOD_3, PERIOD_4, PERIOD_5, PERIOD_6, PERIOD_7, PERIOD_8 INTO NAME period_name VALUE cell
), grant_cell_sums AS (
  SELECT workbook, sheet, row_num,
         sum(CASE WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim(cell) AS DOUBLE) END) AS total
  FROM grant_cells GROUP BY workbook, sheet, row_num
), totals AS (
  SELECT r.workbook,
         replace(lower(regexp_replace(replace(r.sheet, ' 2024', ''), '\s+$', '')), ' ', '_') AS programme,
         r.row_num,
         regexp_replace(replace(replace(r.THEME, '(APPLIED)', '- APPLIED'), '(FUNDED)', '- FUNDED'), '\s+$', '') AS theme,
         regexp_replace(r.METRIC, '\s+$', '') AS metric,
         coalesce(s.total, 0.0) AS total
  FROM grant_rows r LEFT JOIN grant_cell_sums s USING (workbook, sheet, row_num)
), stranded AS (
  SELECT *, CASE WHEN programme IN ('spark', 'build_project', 'kindle') THEN 'project'
                 WHEN programme IN ('build_revenue', 'flourish', 'keystone') THEN 'revenue' END AS strand,
         CASE WHEN theme LIKE '%- APPLIED%' THEN 'APPLIED' WHEN theme LIKE '%- FUNDED%' THEN 'FUNDED' END AS stage
  FROM totals
), staged AS (
  SELECT *, regexp_replace(replace(theme, '- ' || stage, ''), '\s+$', '') AS base_theme
  FROM stranded WHERE stage IS NOT NULL
)
