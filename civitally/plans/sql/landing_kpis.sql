-- Funding awarded, engagement and workforce per workbook and strand.
-- {grant_totals}
, wb AS (SELECT DISTINCT workbook FROM totals),
grid AS (
  SELECT workbook, s.strand, k.kpi FROM wb, (VALUES ('project'), ('revenue')) s(strand),
       (VALUES ('funding_awarded'), ('engagement'), ('workforce')) k(kpi)
), matched AS (
  SELECT workbook, strand, CASE
      WHEN theme = 'FUNDING' AND metric IN ('Amount awarded to individuals (£)', 'Amount awarded to organisations (£)') THEN 'funding_awarded'
      WHEN theme = 'REACH' AND metric IN ('In-person audience', 'Participants') THEN 'engagement'
      WHEN theme = 'CONTRIBUTION TO WORKFORCE' AND metric = 'Total' THEN 'workforce' END AS kpi, total
  FROM stranded WHERE strand IS NOT NULL
)
SELECT g.workbook, g.strand, g.kpi, m.value
FROM grid g LEFT JOIN (SELECT workbook, strand, kpi, sum(total) AS value FROM matched WHERE kpi IS NOT NULL GROUP BY ALL) m
  USING (workbook, strand, kpi)
