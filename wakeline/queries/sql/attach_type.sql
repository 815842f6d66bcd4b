-- Aircraft-days with the served type.
WITH days AS (
    SELECT hex AS icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, count(DISTINCT ts) AS n_positions
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, type FROM days LEFT JOIN aircraft USING (icao)
