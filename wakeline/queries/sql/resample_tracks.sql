-- Tracks on the five-second grid.
WITH points AS (
    SELECT * FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY ts) AS n FROM points
),
ticks AS (
    SELECT a.hex, a.ts, a.lat, a.lon, b.ts AS next_ts, b.lat - a.lat AS north,
        b.lon - a.lon + CASE WHEN b.lon - a.lon > 180 THEN -360 WHEN b.lon - a.lon < -180 THEN 360 ELSE 0 END AS east,
        unnest(range(floor(a.ts / 5)::BIGINT * 5 + 5, ceil(b.ts)::BIGINT, 5)) AS grid_ts
    FROM numbered a JOIN numbered b ON a.hex = b.hex AND a.n + 1 = b.n
    WHERE b.ts - a.ts <= 60
),
moved AS (
    SELECT *, (grid_ts - ts) / (next_ts - ts) AS fraction, lon + fraction * east AS unwrapped FROM ticks
)
SELECT hex AS icao, ts::BIGINT AS grid_ts, lat, lon, false AS interpolated FROM points WHERE ts % 5 = 0
UNION ALL
SELECT hex, grid_ts, lat + fraction * north, unwrapped - 360 * floor((unwrapped + 180) / 360), true FROM moved
