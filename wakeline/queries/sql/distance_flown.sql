-- Tracked distance per aircraft and day.
WITH points AS (
    SELECT * FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY ts) AS n FROM points
),
steps AS (
    SELECT b.hex, b.ts,
        2 * 3440.065 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS nm,
        b.ts - a.ts <= 60 AND nm / (b.ts - a.ts) * 3600 <= 1200 AS counts
    FROM numbered b LEFT JOIN numbered a ON a.hex = b.hex AND a.n = b.n - 1
)
SELECT hex AS icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, count(*) AS n_points,
    count(*) FILTER (counts) AS n_steps, coalesce(sum(nm) FILTER (counts), 0) AS distance_nm
FROM steps
GROUP BY 1, 2
