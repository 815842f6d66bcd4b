-- Runs of airborne points, timed from end to end.
WITH points AS (
    SELECT hex, ts, alt_baro <> 'ground' AS airborne FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND (alt_baro = 'ground' OR (
        regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(alt_baro AS DOUBLE))))
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
stepped AS (
    SELECT *, CASE WHEN lag(airborne) OVER w AND ts - lag(ts) OVER w <= 1800 THEN ts - lag(ts) OVER w END AS step
    FROM points
    WINDOW w AS (PARTITION BY hex ORDER BY ts)
),
numbered AS (
    SELECT *, sum((step IS NULL)::INTEGER) OVER (PARTITION BY hex ORDER BY ts) AS leg FROM stepped WHERE airborne
),
legs AS (
    SELECT hex AS icao, leg::INTEGER AS leg_no, min(ts) AS start_ts, max(ts) AS end_ts,
        (max(ts) - min(ts)) / 3600 AS hours, coalesce(sum(step) FILTER (step > 60), 0) / 3600 AS unheard_hours
    FROM numbered
    GROUP BY hex, leg
)
SELECT legs.*, type, CASE WHEN hours > 0 AND galph > 0 THEN hours * galph * 3.04 * 3.15 / 907.185 END AS co2
FROM legs
LEFT JOIN aircraft USING (icao)
LEFT JOIN fuel_rates ON aircraft_type = nullif(type, '')
