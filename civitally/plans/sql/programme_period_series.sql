-- Every period of every non-blank row with its number and the running total across periods.
-- {grant_totals}
, p AS (
  SELECT r.workbook, r.sheet, r.row_num, u.period,
    CASE WHEN regexp_full_match(trim(u.cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(u.cell) AS DOUBLE) END AS value
  FROM grant_rows r, (SELECT unnest(range(1, 9)) AS period) u0,
       LATERAL (SELECT u0.period AS period, [r.PERIOD_1, r.PERIOD_2, r.PERIOD_3, r.PERIOD_4, r.PERIOD_5, r.PERIOD_6, r.PERIOD_7, r.PERIOD_8][u0.period] AS cell) u
)
SELECT t.workbook, t.programme, t.row_num, t.theme, t.metric, CAST(p.period AS INTEGER) AS period, p.value,
  coalesce(sum(p.value) OVER (PARTITION BY p.workbook, p.sheet, p.row_num ORDER BY p.period), 0.0) AS running_total
FROM p JOIN (SELECT r.workbook, r.sheet, r.row_num, t.programme, t.theme, t.metric FROM grant_rows r
             JOIN totals t ON r.workbook = t.workbook AND r.row_num = t.row_num
               AND replace(lower(regexp_replace(replace(r.sheet, ' 2024', ''), '\s+$', '')), ' ', '_') = t.programme) t
  ON p.workbook = t.workbook AND p.sheet = t.sheet AND p.row_num = t.row_num
