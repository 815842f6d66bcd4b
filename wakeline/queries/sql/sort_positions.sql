-- The served positions, numbered by address and time.
SELECT row_number() OVER (ORDER BY icao NULLS LAST, ts NULLS LAST, lat NULLS LAST, lon NULLS LAST, id) - 1 AS row_no, *
FROM stored_positions
