-- All positions after redoing the days from 2023-12-01 to 2024-02-01.
WITH points AS (
    SELECT * FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
candidates AS (
    SELECT DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, *
    FROM (
        SELECT icao, ts, lat, lon, false AS is_new FROM stored_positions
        UNION ALL
        SELECT hex, ts, lat, lon, true FROM points
    )
)
SELECT event_day, icao, ts, lat, lon
FROM candidates
WHERE is_new = coalesce(event_day BETWEEN DATE '2023-12-01' AND DATE '2024-02-01', false)
