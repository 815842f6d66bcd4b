-- Daily CO2 by grid cell and altitude band.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude
    FROM observations
),
points AS (
    SELECT * FROM parsed
    WHERE hex IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
placed AS (
    SELECT hex AS icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day,
        lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS located,
        CASE WHEN located THEN floor(lat)::INTEGER END AS cell_lat,
        CASE WHEN located THEN floor(lon)::INTEGER END AS cell_lon,
        CASE WHEN alt_baro = 'ground' THEN 'ground' WHEN altitude IS NULL THEN 'unknown'
            WHEN altitude < 10000 THEN 'low' WHEN altitude < 30000 THEN 'middle' ELSE 'high' END AS band
    FROM points
)
SELECT event_day, cell_lat, cell_lon, band, count(*) AS n_positions,
    count(*) FILTER (galph > 0) AS n_rated,
    sum(5 / 3600 * galph * 3.04 * 3.15 / 907.185) FILTER (galph > 0) AS co2
FROM placed
LEFT JOIN aircraft a USING (icao)
LEFT JOIN fuel_rates f ON f.aircraft_type = nullif(a.type, '')
GROUP BY ALL
