-- Hours in the air and on the ground, from the time between reports.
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
timed AS (
    SELECT *, CASE WHEN lead(ts) OVER w - ts <= 60 THEN lead(ts) OVER w - ts ELSE 5 END AS lasts
    FROM points
    WINDOW w AS (PARTITION BY hex ORDER BY ts)
),
days AS (
    SELECT hex AS icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day,
        sum(if(altitude IS NOT NULL, lasts, 0)) / 3600 AS airborne_hours,
        sum(if(alt_baro = 'ground', lasts, 0)) / 3600 AS ground_hours,
        sum(if(altitude IS NOT NULL OR alt_baro = 'ground', 0, lasts)) / 3600 AS unknown_hours
    FROM timed
    GROUP BY 1, 2
)
SELECT days.*,
    CASE WHEN airborne_hours > 0 AND galph > 0 THEN airborne_hours * galph * 3.04 * 3.15 / 907.185 END AS co2
FROM days
LEFT JOIN aircraft a USING (icao)
LEFT JOIN fuel_rates f ON f.aircraft_type = nullif(a.type, '')
