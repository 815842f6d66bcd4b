-- Flights between pairs of airfields.
WITH grounded AS (
    SELECT hex, ts, obs_id, floor(4 * lat)::INTEGER AS to_lat, floor(4 * lon)::INTEGER AS to_lon
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND alt_baro = 'ground'
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
flights AS (
    SELECT hex, lag(to_lat) OVER w AS from_lat, lag(to_lon) OVER w AS from_lon, to_lat, to_lon,
        ts - lag(ts) OVER w AS duration
    FROM grounded
    WINDOW w AS (PARTITION BY hex ORDER BY ts, obs_id)
    QUALIFY duration BETWEEN 300 AND 86400 AND (from_lat <> to_lat OR from_lon <> to_lon)
)
SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS n_flights, count(DISTINCT hex) AS n_aircraft,
    median(duration) AS median_seconds
FROM flights
GROUP BY ALL
