-- The position in each observation.
SELECT hex AS icao, ts, lat, lon FROM observations WHERE hex IS NOT NULL AND ts IS NOT NULL
