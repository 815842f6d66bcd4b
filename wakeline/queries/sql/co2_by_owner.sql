-- Daily hours and CO2 by the owner of the time.
WITH days AS (
    SELECT hex AS icao, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day,
        count(DISTINCT ts) AS n_positions,
        printf('%.2f', n_positions::DOUBLE * 5 / 3600)::DOUBLE AS hours_flown
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2
),
rated AS (
    SELECT days.*, a.type, a.registration, a.owner, f.category,
        CASE WHEN hours_flown > 0 AND galph > 0
            THEN printf('%.2f', hours_flown * galph * 3.04 * 3.15 / 907.185)::DOUBLE END AS co2
    FROM days
    LEFT JOIN aircraft a USING (icao)
    LEFT JOIN fuel_rates f ON f.aircraft_type = nullif(a.type, '')
),
clean AS (
    SELECT entry_id, dump_day, lower(icao) AS icao,
        nullif(registration, '') AS registration, nullif(type, '') AS type,
        nullif(manufacturer, '') AS manufacturer, nullif(model, '') AS model,
        nullif(ownop, '') AS ownop, nullif(owner, '') AS owner
    FROM registry_history
),
entries AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY icao, dump_day ORDER BY entry_id DESC) = 1
)
SELECT e.ownop AS owner, event_day, count(*) AS n_aircraft, count(co2) AS n_rated,
    sum(hours_flown) AS hours_flown, sum(co2) AS co2
FROM rated r ASOF LEFT JOIN entries e ON lower(r.icao) = e.icao AND r.event_day >= e.dump_day
GROUP BY 1, 2
