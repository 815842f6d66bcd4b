-- Timed records per aircraft and collection day.
SELECT hex AS icao, batch_day, count(ts) AS n_records FROM observations WHERE hex IS NOT NULL GROUP BY ALL
