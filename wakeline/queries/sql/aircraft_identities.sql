-- Each address's registrations and types.
SELECT hex AS icao, r AS registration, t AS type, count(DISTINCT obs_id) AS n_reports,
    count(DISTINCT batch_day) AS n_days, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) OVER (PARTITION BY hex) AS n_variants,
    min(obs_id) = min(min(obs_id)) OVER (PARTITION BY hex) AS is_first
FROM observations
WHERE hex IS NOT NULL
GROUP BY hex, r, t
