-- Flight time without a CO2 figure, by cause.
WITH positions AS (
    SELECT DISTINCT hex AS icao, ts FROM observations WHERE hex IS NOT NULL AND ts IS NOT NULL
)
SELECT
    CASE WHEN a.icao IS NULL THEN 'unknown_aircraft' WHEN coalesce(a.type, '') = '' THEN 'no_type'
        WHEN f.aircraft_type IS NULL THEN 'no_rate' ELSE 'unusable_rate' END AS reason,
    nullif(a.type, '') AS type, count(DISTINCT positions.icao) AS n_aircraft, count(*) AS n_positions,
    count(*) * 5 / 3600 AS hours, count(*) / (SELECT count(*) FROM positions) AS share
FROM positions
LEFT JOIN aircraft a USING (icao)
LEFT JOIN fuel_rates f ON f.aircraft_type = nullif(a.type, '')
WHERE NOT coalesce(galph > 0, false)
GROUP BY 1, 2
