-- Daily hours of the served positions.
WITH served AS (
    SELECT icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, count(*) AS n_positions
    FROM stored_positions
    WHERE icao IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, printf('%.2f', n_positions::DOUBLE * 5 / 3600)::DOUBLE AS hours_flown FROM served
