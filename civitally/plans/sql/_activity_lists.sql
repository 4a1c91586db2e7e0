WITH act AS (SELECT DISTINCT * FROM school_activity),
parsed AS (
  SELECT *,
    CASE WHEN schools IS NULL THEN CAST([] AS VARCHAR[])
         WHEN regexp_full_match(schools, '\s*\[.*\]\s*') THEN
           list_transform(regexp_extract_all(schools, '(''[^'']*''|"[^"]*"|None)', 1),
                          lambda t: CASE WHEN t = 'None' THEN NULL ELSE substr(t, 2, length(t) - 2) END)
         ELSE [schools] END AS school_items,
    CASE WHEN wards IS NULL THEN CAST([] AS VARCHAR[])
         WHEN regexp_full_match(wards, '\s*\[.*\]\s*') THEN
           list_transform(regexp_extract_all(wards, '(''[^'']*''|"[^"]*"|None)', 1),
                          lambda t: CASE WHEN t = 'None' THEN NULL ELSE substr(t, 2, length(t) - 2) END)
         ELSE [wards] END AS ward_items
  FROM act
)
