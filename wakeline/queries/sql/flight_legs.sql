-- Runs of airborne points.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude
    FROM observations
),
points AS (
    SELECT * FROM parsed
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND (alt_baro = 'ground' OR altitude IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
marked AS (
    SELECT *, NOT coalesce(lag(altitude) OVER w IS NOT NULL AND ts - lag(ts) OVER w <= 1800, false) AS opens,
        coalesce(lag(alt_baro) OVER w = 'ground' AND ts - lag(ts) OVER w <= 60, false) AS took_off,
        coalesce(lead(alt_baro) OVER w = 'ground' AND lead(ts) OVER w - ts <= 60, false) AS landed
    FROM points
    WINDOW w AS (PARTITION BY hex ORDER BY ts)
),
numbered AS (
    SELECT *, nullif(trim(flight, ' '), '') AS sign, sum(opens::INTEGER) OVER w AS leg
    FROM marked
    WHERE altitude IS NOT NULL
    WINDOW w AS (PARTITION BY hex ORDER BY ts)
),
counted AS (
    SELECT *, count(sign) OVER (PARTITION BY hex, leg, sign) AS n_signed FROM numbered
)
SELECT hex AS icao, leg::INTEGER AS leg_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
    max(altitude) AS max_altitude, first(sign ORDER BY n_signed DESC, sign) AS callsign,
    first(took_off ORDER BY ts) AS took_off, last(landed ORDER BY ts) AS landed
FROM counted
GROUP BY hex, leg
