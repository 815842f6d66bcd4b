-- Positions and aircraft per day and map tile.
WITH points AS (
    SELECT * FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
zoomed AS (
    SELECT hex, ts, lat, lon, unnest([2, 5, 8, 11]) AS zoom FROM points
)
SELECT DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, zoom,
    least(floor((lon + 180) / (180 / 2 ^ zoom)), 2 * 2 ^ zoom - 1)::INTEGER AS tile_x,
    least(floor((lat + 90) / (180 / 2 ^ zoom)), 2 ^ zoom - 1)::INTEGER AS tile_y,
    count(*) AS n_positions, count(DISTINCT hex) AS n_aircraft
FROM zoomed
GROUP BY ALL
