-- Answers to the CO2 requests.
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
asked AS (
    SELECT request_id, icao, try_cast(day_text AS DATE) AS event_day
    FROM api_requests
    WHERE endpoint = 'co2' AND icao IS NOT NULL AND regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?')
)
SELECT request_id, icao, event_day, coalesce(hours_flown, 0) AS hours_flown, co2
FROM asked LEFT JOIN rated USING (icao, event_day)
WHERE year(event_day) > 0
