-- What became of each batch's rows.
WITH judged AS (
    SELECT *, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day,
        CASE WHEN hex IS NULL OR ts IS NULL THEN 'keyless'
            WHEN obs_id < max(obs_id) OVER (PARTITION BY hex, ts) THEN 'superseded' ELSE 'kept' END AS fate
    FROM observations
)
SELECT feed, batch_day, event_day, count(*) AS n_rows, count(*) - count(DISTINCT obs_id) AS n_redelivered,
    count(DISTINCT obs_id) FILTER (fate = 'keyless') AS n_keyless,
    count(DISTINCT obs_id) FILTER (fate = 'superseded') AS n_superseded,
    count(DISTINCT obs_id) FILTER (fate = 'kept') AS n_kept,
    count(DISTINCT obs_id) FILTER (epoch_us(received_at) // 1000000 - floor(ts) > 60) AS n_late
FROM judged
GROUP BY ALL
