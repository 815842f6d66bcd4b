-- The first page of seen identities.
SELECT DISTINCT hex AS icao, r AS registration, t AS type FROM observations
WHERE hex IS NOT NULL
ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
LIMIT 100
