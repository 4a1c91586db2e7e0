-- Each raw sheet name with its programme key, strand and row count.
SELECT workbook, sheet, programme,
  CASE WHEN programme IN ('spark', 'build_project', 'kindle') THEN 'project'
       WHEN programme IN ('build_revenue', 'flourish', 'keystone') THEN 'revenue' END AS strand, rows
FROM (SELECT workbook, sheet, replace(lower(regexp_replace(replace(sheet, ' 2024', ''), '\s+$', '')), ' ', '_') AS programme,
             CAST(count(*) AS BIGINT) AS rows FROM grant_sheets GROUP BY workbook, sheet)
