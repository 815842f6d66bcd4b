-- Daily counts in which observed days replace served ones.
WITH served AS (
    SELECT icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, count(*) AS n_positions
    FROM stored_positions
    WHERE icao IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
observed AS (
    SELECT hex AS icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, count(DISTINCT ts) AS n_positions
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM observed UNION ALL SELECT * FROM served ANTI JOIN observed USING (event_day)
