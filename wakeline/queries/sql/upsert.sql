-- Served aircraft overwritten by whole registry entries.
WITH newest AS (
    SELECT lower(icao) AS address, nullif(registration, '') AS registration, nullif(type, '') AS type,
        nullif(ownop, '') AS owner, nullif(manufacturer, '') AS manufacturer, nullif(model, '') AS model
    FROM registry_history
    QUALIFY row_number() OVER (PARTITION BY lower(icao) ORDER BY dump_day DESC, entry_id DESC) = 1
)
SELECT coalesce(a.icao, address) AS icao, n.registration, n.type, n.owner, n.manufacturer, n.model
FROM newest n LEFT JOIN aircraft a ON lower(a.icao) = address
UNION ALL
SELECT * FROM aircraft ANTI JOIN newest ON lower(icao) = address
