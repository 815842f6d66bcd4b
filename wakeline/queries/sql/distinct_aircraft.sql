-- Every identity that was seen.
SELECT DISTINCT hex AS icao, r AS registration, t AS type FROM observations WHERE hex IS NOT NULL
