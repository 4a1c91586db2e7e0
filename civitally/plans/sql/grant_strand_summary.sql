-- Programme totals side by side per strand, theme and metric.
-- {grant_totals}
, s AS (
  SELECT workbook, strand, theme, metric,
    coalesce(sum(total) FILTER (WHERE programme IN ('spark', 'build_revenue')), 0.0) AS first_total,
    coalesce(sum(total) FILTER (WHERE programme IN ('build_project', 'flourish')), 0.0) AS second_total,
    coalesce(sum(total) FILTER (WHERE programme IN ('kindle', 'keystone')), 0.0) AS third_total
  FROM stranded WHERE strand IS NOT NULL AND theme IS NOT NULL AND metric IS NOT NULL
  GROUP BY ALL
)
SELECT *, first_total + second_total + third_total AS strand_total FROM s
