-- Each address's newest registry entry.
WITH clean AS (
    SELECT entry_id, dump_day, lower(icao) AS icao,
        nullif(registration, '') AS registration, nullif(type, '') AS type,
        nullif(manufacturer, '') AS manufacturer, nullif(model, '') AS model,
        nullif(ownop, '') AS ownop, nullif(owner, '') AS owner
    FROM registry_history
),
latest AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY icao ORDER BY dump_day DESC, entry_id DESC) = 1
)
SELECT icao, dump_day, registration, type, manufacturer, model, ownop, owner,
    dump_day = (SELECT max(dump_day) FROM registry_history) AS still_listed
FROM latest
