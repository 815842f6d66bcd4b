-- All positions, numbered in export order.
SELECT row_number() OVER (ORDER BY hex, ts, lat NULLS LAST, lon NULLS LAST) - 1 AS row_no,
    hex AS icao, ts, lat, lon
FROM observations
WHERE hex <> '' AND ts IS NOT NULL
