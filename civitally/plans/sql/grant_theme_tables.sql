-- Rounded mean value per metric of each plain theme with the theme's row total.
-- {grant_totals}
, per_metric AS (
  SELECT workbook, programme, theme, metric, CAST(round_even(avg(total), 0) AS BIGINT) AS value
  FROM totals
  WHERE theme IS NOT NULL
    AND theme NOT IN ('WARDS - APPLICANT BASED', 'WARDS - FUNDED', 'WARDS - RECEIVING ACTIVITY',
      'AGE - APPLIED', 'AGE - FUNDED', 'DISABILITY - APPLIED', 'DISABILITY - FUNDED', 'SEX - APPLIED', 'SEX - FUNDED',
      'GENDER REGISTERED AT BIRTH - APPLIED', 'GENDER REGISTERED AT BIRTH - FUNDED',
      'ETHNIC ORIGIN - APPLIED', 'ETHNIC ORIGIN - FUNDED', 'SEXUAL ORIENTATION - APPLIED', 'SEXUAL ORIENTATION - FUNDED',
      'RELIGIOUS BELIEF - APPLIED', 'RELIGIOUS BELIEF - FUNDED', 'CARER - APPLIED', 'CARER - FUNDED')
  GROUP BY ALL
)
SELECT workbook, programme, theme,
       lower(regexp_replace(replace(replace(replace(replace(replace(theme, ' ', '_'), '/', '_'), '(', ''), ')', ''), '_-_', '_'), '\s+$', '')) AS theme_slug,
       replace(metric, ',', ' ') AS metric, value,
       CAST(sum(value) OVER (PARTITION BY workbook, programme, theme) AS BIGINT) AS row_total
FROM per_metric
