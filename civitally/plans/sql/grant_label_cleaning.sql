-- Each distinct raw theme with its normalised theme, base theme, stage, slug and kind.
WITH t AS (
  SELECT raw_theme, regexp_replace(replace(replace(raw_theme, '(APPLIED)', '- APPLIED'), '(FUNDED)', '- FUNDED'), '\s+$', '') AS theme
  FROM (SELECT DISTINCT THEME AS raw_theme FROM grant_sheets WHERE THEME IS NOT NULL)
), s AS (
  SELECT *, CASE WHEN theme LIKE '%- APPLIED%' THEN 'APPLIED' WHEN theme LIKE '%- FUNDED%' THEN 'FUNDED' END AS stage FROM t
), b AS (
  SELECT *, CASE WHEN stage IS NULL THEN theme ELSE regexp_replace(replace(theme, '- ' || stage, ''), '\s+$', '') END AS base_theme FROM s
)
SELECT raw_theme, theme, base_theme, stage,
  lower(regexp_replace(replace(replace(replace(replace(replace(theme, ' ', '_'), '/', '_'), '(', ''), ')', ''), '_-_', '_'), '\s+$', '')) AS slug,
  CASE WHEN theme IN ('WARDS - APPLICANT BASED', 'WARDS - FUNDED', 'WARDS - RECEIVING ACTIVITY') THEN 'ward'
       WHEN stage IS NOT NULL AND base_theme IN ('AGE', 'DISABILITY', 'SEX', 'GENDER REGISTERED AT BIRTH', 'ETHNIC ORIGIN',
                                                 'SEXUAL ORIENTATION', 'RELIGIOUS BELIEF', 'CARER') THEN 'demographic'
       ELSE 'plain' END AS kind
FROM b
