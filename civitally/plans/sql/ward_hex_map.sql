-- In-person attendance per ward on every layout cell.
WITH c AS (SELECT layout, unnest(hexes, recursive := true) FROM ward_layout),
v AS (SELECT ward_code, sum(in_person) AS value FROM (SELECT DISTINCT * FROM event_returns) GROUP BY ward_code)
SELECT layout, code, n, label, q, r, colour, substr(n, 1, 3) AS short_label, CAST(v.value AS BIGINT) AS value
FROM c LEFT JOIN v ON c.code = v.ward_code
