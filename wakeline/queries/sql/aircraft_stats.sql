-- Each aircraft's extremes and emergency flag.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude,
        CASE WHEN regexp_full_match(gs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(gs AS DOUBLE)) THEN try_cast(gs AS DOUBLE) END AS speed
    FROM observations
)
SELECT hex AS icao, max(altitude) AS max_altitude_baro, max(speed) AS max_ground_speed,
    bool_or(coalesce(emergency <> 'none', false)) AS had_emergency
FROM parsed
WHERE hex IS NOT NULL
GROUP BY hex
