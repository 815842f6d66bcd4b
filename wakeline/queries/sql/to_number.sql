-- How each altitude text is read.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude
    FROM observations
)
SELECT alt_baro, count(*) AS n_reports, altitude FROM parsed GROUP BY ALL
