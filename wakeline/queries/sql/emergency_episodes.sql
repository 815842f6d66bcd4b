-- Runs of emergency reports.
WITH points AS (
    SELECT * FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND emergency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hex, ts ORDER BY obs_id DESC) = 1
),
marked AS (
    SELECT *, NOT coalesce(lag(emergency) OVER w <> 'none' AND ts - lag(ts) OVER w <= 300, false) AS opens,
        coalesce(lead(emergency) OVER w = 'none' AND lead(ts) OVER w - ts <= 300, false) AS cleared
    FROM points
    WINDOW w AS (PARTITION BY hex ORDER BY ts)
),
alarms AS (
    SELECT *, sum(opens::INTEGER) OVER w AS episode
    FROM marked
    WHERE emergency <> 'none'
    WINDOW w AS (PARTITION BY hex ORDER BY ts)
)
SELECT hex AS icao, episode::INTEGER AS episode_no, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_reports, list_sort(list(DISTINCT emergency)) AS kinds,
    first(squawk ORDER BY ts) AS first_squawk, last(cleared ORDER BY ts) AS cleared
FROM alarms
GROUP BY hex, episode
