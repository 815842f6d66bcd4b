-- Served and observed positions together.
SELECT * FROM stored_positions
UNION ALL BY NAME
SELECT hex AS icao, ts, lat, lon, feed FROM observations WHERE hex IS NOT NULL AND ts IS NOT NULL
