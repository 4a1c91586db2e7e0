-- One row per non-null period cell of a non-blank row, with its number or null.
-- {grant_totals}
SELECT r.workbook, replace(lower(regexp_replace(replace(r.sheet, ' 2024', ''), '\s+$', '')), ' ', '_') AS programme, r.row_num,
  regexp_replace(replace(replace(r.THEME, '(APPLIED)', '- APPLIED'), '(FUNDED)', '- FUNDED'), '\s+$', '') AS theme,
  regexp_replace(r.METRIC, '\s+$', '') AS metric, CAST(substr(c.period_name, 8) AS INTEGER) AS period, c.cell AS raw,
  CASE WHEN regexp_full_match(trim(c.cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.cell) AS DOUBLE) END AS value
FROM grant_rows r JOIN grant_cells c USING (workbook, sheet, row_num)
