WITH snapshots AS (
    SELECT feed, batch_day, epoch_us(min(received_at)) / 1e6 - ts AS delay
    FROM observations WHERE ts IS NOT NULL GROUP BY feed, batch_day, ts
)
SELECT feed, batch_day, count(*) AS n_snapshots, min(delay) AS min_delay, max(delay) AS max_delay,
    median(delay) AS median_delay,
    CASE WHEN median(delay) < 0 THEN 'fast' WHEN median(delay) > 10 THEN 'slow' ELSE 'right' END AS clock
FROM snapshots GROUP BY feed, batch_day
