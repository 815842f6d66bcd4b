-- Take-offs and landings per cell and hour.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude
    FROM observations
),
points AS (
    SELECT * FROM parsed
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND (alt_baro = 'ground' OR altitude IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY ts) AS n FROM points
),
grounded AS (
    SELECT *, n + unnest([-1, 1]) AS other_n FROM numbered
    WHERE alt_baro = 'ground' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT floor(4 * g.lat)::INTEGER AS cell_lat, floor(4 * g.lon)::INTEGER AS cell_lon,
    DATE '1970-01-01' + floor(g.ts / 86400)::INTEGER AS event_day,
    (floor(g.ts / 3600) - 24 * floor(g.ts / 86400))::INTEGER AS utc_hour,
    count(*) FILTER (a.n > g.n) AS n_takeoffs, count(*) FILTER (a.n < g.n) AS n_landings,
    count(DISTINCT g.hex) AS n_aircraft
FROM grounded g JOIN numbered a ON a.hex = g.hex AND a.n = g.other_n
WHERE a.altitude IS NOT NULL AND abs(a.ts - g.ts) <= 60
GROUP BY ALL
