-- Least-squares lines of speed over altitude.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(alt_baro, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(alt_baro AS DOUBLE)) THEN try_cast(alt_baro AS DOUBLE) END AS altitude,
        CASE WHEN regexp_full_match(gs, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(gs AS DOUBLE)) THEN try_cast(gs AS DOUBLE) END AS speed
    FROM observations
),
reports AS (
    SELECT DISTINCT obs_id, t, altitude / 1000 AS x, speed AS y FROM parsed
    WHERE t <> '' AND x IS NOT NULL AND y IS NOT NULL
),
lines AS (
    SELECT t, count(*) AS n_reports, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM reports
    GROUP BY t
    HAVING count(*) >= 30 AND count(DISTINCT x) > 1
),
misses AS (
    SELECT *, abs(y - intercept - slope * x) AS miss, sqrt(avg(miss ^ 2) OVER (PARTITION BY t)) AS rmse
    FROM reports JOIN lines USING (t)
)
SELECT t AS type, n_reports, intercept, slope, rmse, count(*) FILTER (miss > 3 * rmse AND miss > 1) AS n_outliers
FROM misses
GROUP BY ALL
