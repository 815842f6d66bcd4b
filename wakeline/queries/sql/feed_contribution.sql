WITH heard AS (
    SELECT DISTINCT feed, hex, floor(ts / 60) AS minute, DATE '1970-01-01' + floor(ts / 86400)::INT AS event_day
    FROM observations WHERE hex IS NOT NULL AND ts IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY hex, minute) = 1 AS is_sole FROM heard
)
SELECT feed, event_day, count(DISTINCT hex) AS n_aircraft, count(*) AS n_minutes,
    count(*) FILTER (is_sole) AS n_sole_minutes, count(*) FILTER (is_sole) / count(*) AS sole_share
FROM compared GROUP BY feed, event_day
