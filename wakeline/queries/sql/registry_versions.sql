-- Each aircraft's versions with their validity.
WITH clean AS (
    SELECT entry_id, dump_day, lower(icao) AS icao,
        nullif(registration, '') AS registration, nullif(type, '') AS type,
        nullif(manufacturer, '') AS manufacturer, nullif(model, '') AS model,
        nullif(ownop, '') AS ownop, nullif(owner, '') AS owner
    FROM registry_history
),
entries AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY icao, dump_day ORDER BY entry_id DESC) = 1
),
dumps AS (
    SELECT dump_day, lag(dump_day) OVER w AS previous_day, lead(dump_day) OVER w AS next_day,
        row_number() OVER w AS dump_no
    FROM (SELECT DISTINCT dump_day FROM registry_history)
    WINDOW w AS (ORDER BY dump_day)
),
dated AS (
    SELECT * FROM entries JOIN dumps USING (dump_day)
),
islands AS (
    SELECT *, dump_no - row_number() OVER (
        PARTITION BY icao, registration, type, manufacturer, model, ownop, owner ORDER BY dump_no
    ) AS island
    FROM dated
)
SELECT icao, row_number() OVER (PARTITION BY icao ORDER BY min(dump_day))::INTEGER AS version_no,
    min(dump_day) AS valid_from, last(next_day ORDER BY dump_day) AS valid_to,
    registration, type, manufacturer, model, ownop, owner
FROM islands
GROUP BY icao, island, registration, type, manufacturer, model, ownop, owner
