-- What the stream of sliding windows must hold once it has caught up.
WITH windowed AS (
    SELECT *, (floor(ts / 60)::BIGINT - unnest(range(5))) * 60 AS window_start
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
)
SELECT feed, window_start, count(DISTINCT obs_id) AS n_reports, count(DISTINCT hex) AS n_aircraft,
    count(DISTINCT hex) FILTER (emergency <> 'none') AS n_emergency_aircraft
FROM windowed
GROUP BY ALL
