-- Applied against funded per strand and demographic category, both non-zero.
-- {grant_totals}
, pooled AS (
  SELECT workbook, strand, base_theme AS theme, metric,
    CAST(trunc(coalesce(sum(total) FILTER (WHERE stage = 'APPLIED'), 0)) AS BIGINT) AS applied,
    CAST(trunc(coalesce(sum(total) FILTER (WHERE stage = 'FUNDED'), 0)) AS BIGINT) AS funded
  FROM staged
  WHERE strand IS NOT NULL AND base_theme IN ('AGE', 'DISABILITY', 'SEX', 'GENDER REGISTERED AT BIRTH', 'ETHNIC ORIGIN',
                                               'SEXUAL ORIENTATION', 'RELIGIOUS BELIEF', 'CARER')
    AND theme = base_theme || ' - ' || stage
  GROUP BY ALL
)
SELECT * FROM pooled WHERE applied <> 0 AND funded <> 0
