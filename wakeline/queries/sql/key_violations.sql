-- Null and repeated keys of three loads.
WITH grouped AS (
    SELECT 'positions' AS target, hex AS icao, ts, NULL::DATE AS dump_day, hex IS NULL OR ts IS NULL AS keyless,
        count(*) AS n_rows, count(DISTINCT (lat, lon)) AS n_variants
    FROM observations GROUP BY hex, ts
    UNION ALL
    SELECT 'aircraft', hex, NULL, NULL, hex IS NULL, count(DISTINCT (r, t)), count(DISTINCT (r, t))
    FROM observations GROUP BY hex
    UNION ALL
    SELECT 'registry', icao, NULL, dump_day, false, count(*), count(DISTINCT (registration, type))
    FROM registry_history GROUP BY icao, dump_day
)
SELECT target, icao, ts, dump_day, if(keyless, 'null_key', 'duplicate') AS problem, n_rows, n_variants
FROM grouped
WHERE keyless OR n_rows > 1
