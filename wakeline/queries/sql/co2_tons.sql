-- Daily CO2 of the served positions.
WITH served AS (
    SELECT icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, count(*) AS n_positions
    FROM stored_positions
    WHERE icao IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT *, printf('%.2f', n_positions::DOUBLE * 5 / 3600)::DOUBLE AS hours_flown FROM served
)
SELECT days.*,
    CASE WHEN hours_flown > 0 AND galph > 0
        THEN printf('%.2f', hours_flown * galph * 3.04 * 3.15 / 907.185)::DOUBLE END AS co2
FROM days
LEFT JOIN aircraft a USING (icao)
LEFT JOIN fuel_rates f ON f.aircraft_type = nullif(a.type, '')
