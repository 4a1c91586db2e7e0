-- Each distinct event return with acceptance and the first failing reason.
WITH r AS (SELECT DISTINCT * FROM event_returns)
SELECT return_id, ward_code, events, in_person, online, reason IS NULL AS accepted, reason FROM (
  SELECT r.*, CASE WHEN r.ward_code IS NULL THEN 'null_ward' WHEN r.ward_code = 'UNKNOWN' THEN 'unknown_ward'
    WHEN r.ward_code NOT IN (SELECT ward_code FROM wards) THEN 'unlisted_ward'
    WHEN events IS NULL OR in_person IS NULL OR online IS NULL THEN 'null_measure' END AS reason
  FROM r)
