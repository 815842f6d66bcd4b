-- Each address's first identity.
SELECT hex AS icao, r AS registration, t AS type FROM observations
WHERE hex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hex ORDER BY obs_id) = 1
