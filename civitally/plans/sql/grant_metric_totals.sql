-- Cleaned programme, theme and metric with the total of numeric period cells per sheet row.
-- {grant_totals}
SELECT workbook, programme, row_num, theme, metric, total FROM totals
