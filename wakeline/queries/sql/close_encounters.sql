-- Pairs of flying aircraft that lost separation.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude,
        CASE WHEN regexp_full_match(gs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(gs AS DOUBLE)) THEN try_cast(gs AS DOUBLE) END AS speed
    FROM observations
),
flying AS (
    SELECT lower(hex) AS icao, floor(ts / 5)::BIGINT AS slot, lat, lon, altitude
    FROM parsed
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND altitude IS NOT NULL AND speed >= 50
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY icao, slot ORDER BY obs_id DESC) = 1
),
pairs AS (
    SELECT a.slot, a.icao AS icao_a, b.icao AS icao_b, abs(a.altitude - b.altitude) AS feet,
        2 * 3440.065 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS nm
    FROM flying a JOIN flying b ON a.slot = b.slot AND a.icao < b.icao
)
SELECT DATE '1970-01-01' + floor(slot * 5 / 86400)::INTEGER AS event_day, icao_a, icao_b, count(*) AS n_slots,
    min(slot) AS first_slot, min(nm) AS min_distance_nm, min(feet) AS min_vertical_ft
FROM pairs
WHERE nm < 3 AND feet < 1000
GROUP BY ALL
