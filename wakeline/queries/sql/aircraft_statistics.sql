-- Answers to the statistics requests.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude,
        CASE WHEN regexp_full_match(gs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(gs AS DOUBLE)) THEN try_cast(gs AS DOUBLE) END AS speed
    FROM observations
),
extremes AS (
    SELECT hex, max(altitude) AS max_altitude_baro, max(speed) AS max_ground_speed,
        bool_or(coalesce(emergency <> 'none', false)) AS had_emergency
    FROM parsed
    GROUP BY hex
)
SELECT request_id, icao,
    if(hex IS NULL, 0, max_altitude_baro) AS max_altitude_baro,
    if(hex IS NULL, 0, max_ground_speed) AS max_ground_speed,
    coalesce(had_emergency, false) AS had_emergency
FROM api_requests LEFT JOIN extremes ON hex = icao
WHERE endpoint = 'stats' AND icao IS NOT NULL
