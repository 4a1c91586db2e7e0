-- Numeric and junk cells per sheet and period column.
WITH cells AS (
  UNPIVOT (SELECT workbook, sheet, row_num, PERIOD_1, PERIOD_2, PERIOD_3, PERIOD_4, PERIOD_5, PERIOD_6, PERIOD_7, PERIOD_8
           FROM grant_sheets)
  ON PERIOD_1, PERIOD_2, PERIOD_3, PERIOD_4, PERIOD_5, PERIOD_6, PERIOD_7, PERIOD_8 INTO NAME period_name VALUE cell
), sheets AS (SELECT DISTINCT workbook, sheet FROM grant_sheets),
grid AS (SELECT workbook, sheet, unnest(range(1, 9)) AS period FROM sheets),
agg AS (
  SELECT workbook, sheet, CAST(substr(period_name, 8) AS INTEGER) AS period, count(*) AS cells,
    count_if(regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS numeric,
    sum(CASE WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(cell) AS DOUBLE) END) AS numeric_sum
  FROM cells GROUP BY ALL
)
SELECT g.workbook, g.sheet, CAST(g.period AS INTEGER) AS period, CAST(coalesce(cells, 0) AS BIGINT) AS cells,
       CAST(coalesce(numeric, 0) AS BIGINT) AS numeric, CAST(coalesce(cells, 0) - coalesce(numeric, 0) AS BIGINT) AS junk,
       coalesce(numeric_sum, 0.0) AS numeric_sum
FROM grid g LEFT JOIN agg a ON g.workbook = a.workbook AND g.sheet = a.sheet AND g.period = a.period
