-- Defects per feed and message source.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude,
        CASE WHEN regexp_full_match(gs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(gs AS DOUBLE)) THEN try_cast(gs AS DOUBLE) END AS speed
    FROM observations
)
SELECT feed, type AS source_type, count(*) AS n_reports,
    count(*) FILTER (hex IS NULL OR NOT regexp_full_match(hex, '~?[0-9a-f]{6}')) AS n_bad_hex,
    count(*) FILTER (t IS NULL OR t = '') AS n_no_type,
    count(*) FILTER (alt_baro = 'ground') AS n_ground,
    count(*) FILTER (alt_baro <> 'ground' AND altitude IS NULL) AS n_junk_altitude,
    count(gs) - count(speed) AS n_junk_speed,
    count(*) FILTER (lat IS NULL OR lon IS NULL) AS n_unlocated,
    count(lat + lon) FILTER (abs(lat) > 90 OR abs(lon) > 180) AS n_out_of_range
FROM (SELECT DISTINCT ON (obs_id) * FROM parsed)
GROUP BY ALL
