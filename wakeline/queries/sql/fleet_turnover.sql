-- New, retained, returning and lost aircraft.
WITH days AS (
    SELECT batch_day, row_number() OVER (ORDER BY batch_day) AS day_no
    FROM (SELECT DISTINCT batch_day FROM observations)
),
seen AS (
    SELECT DISTINCT hex, day_no, min(day_no) OVER (PARTITION BY hex) AS first_no
    FROM observations JOIN days USING (batch_day)
    WHERE hex IS NOT NULL
),
states AS (
    SELECT coalesce(n.hex, o.hex) AS icao, coalesce(n.day_no, o.day_no + 1) AS day_no,
        CASE WHEN n.hex IS NULL THEN 'lost' WHEN o.hex IS NOT NULL THEN 'retained'
            WHEN n.day_no = n.first_no THEN 'new' ELSE 'returned' END AS state
    FROM seen o FULL JOIN seen n ON o.hex = n.hex AND o.day_no + 1 = n.day_no
)
SELECT batch_day, nullif(type, '') AS type, count(*) FILTER (state <> 'lost') AS n_seen,
    count(*) FILTER (state = 'new') AS n_new, count(*) FILTER (state = 'retained') AS n_retained,
    count(*) FILTER (state = 'returned') AS n_returned, count(*) FILTER (state = 'lost') AS n_lost
FROM states JOIN days USING (day_no) LEFT JOIN aircraft USING (icao)
GROUP BY 1, 2
