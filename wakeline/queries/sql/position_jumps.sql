-- Points out of reach of the point before them.
WITH points AS (
    SELECT * FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY ts) AS n FROM points
),
spans AS (
    SELECT *, n - unnest([1, 2]) AS from_n FROM numbered
),
jumps AS (
    SELECT b.hex, b.n, b.from_n, b.obs_id, a.obs_id AS previous_obs_id,
        2 * 3440.065 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS nm
    FROM spans b JOIN numbered a ON a.hex = b.hex AND a.n = b.from_n
    WHERE nm > 1 AND nm / (b.ts - a.ts) * 3600 > 1200
)
SELECT obs_id, hex AS icao, previous_obs_id, nm AS distance_nm,
    EXISTS (SELECT 1 FROM jumps k WHERE k.hex = j.hex AND k.n = j.n + 1 AND k.from_n = j.n)
    AND NOT EXISTS (SELECT 1 FROM jumps k WHERE k.hex = j.hex AND k.n = j.n + 1 AND k.from_n = j.from_n)
        AS is_spike
FROM jumps j
WHERE from_n = n - 1
