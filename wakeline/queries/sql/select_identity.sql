-- The identity in each observation.
SELECT hex AS icao, r AS registration, t AS type, obs_id FROM observations WHERE hex IS NOT NULL
