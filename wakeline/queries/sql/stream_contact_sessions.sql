-- What the stream of contact sessions must hold once it has caught up.
WITH instants AS (
    SELECT DISTINCT feed, hex, ts FROM observations WHERE hex IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY feed, hex ORDER BY ts) > 30, true) AS opens FROM instants
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY feed, hex ORDER BY ts) AS session_no FROM marked
)
SELECT feed, hex AS icao, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_snapshots
FROM numbered
GROUP BY feed, hex, session_no
