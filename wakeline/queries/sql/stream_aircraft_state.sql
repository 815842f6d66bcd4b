-- What the stream of aircraft states must hold once it has caught up.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude,
        CASE WHEN regexp_full_match(gs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(gs AS DOUBLE)) THEN try_cast(gs AS DOUBLE) END AS speed
    FROM observations
),
extremes AS (
    SELECT hex, min(ts) AS first_ts, max(ts) AS last_ts,
        max(altitude) AS max_altitude_baro, max(speed) AS max_ground_speed,
        bool_or(coalesce(emergency <> 'none', false)) AS had_emergency
    FROM parsed
    WHERE hex IS NOT NULL AND ts IS NOT NULL
    GROUP BY hex
),
newest AS (
    SELECT hex, ts AS position_ts, lat, lon FROM observations
    WHERE ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY hex ORDER BY ts DESC, obs_id DESC) = 1
)
SELECT hex AS icao, first_ts, last_ts, position_ts, lat, lon, max_altitude_baro, max_ground_speed, had_emergency
FROM extremes LEFT JOIN newest USING (hex)
