-- Served aircraft plus the seen ones that they lack.
WITH seen AS (
    SELECT hex AS icao, r AS registration, t AS type FROM observations
    WHERE hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hex ORDER BY obs_id) = 1
)
SELECT * FROM aircraft UNION ALL BY NAME SELECT * FROM seen ANTI JOIN aircraft USING (icao)
