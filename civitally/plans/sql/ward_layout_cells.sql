-- One row per hex-map layout cell with a flag for official ward codes.
WITH c AS (SELECT layout, unnest(hexes, recursive := true) FROM ward_layout)
SELECT layout, code, n, label, q, r, colour, code IN (SELECT ward_code FROM wards) AS in_wards FROM c
