-- The seen aircraft with their registry details.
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
),
seen AS (
    SELECT hex, r, t FROM observations
    WHERE hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hex ORDER BY obs_id) = 1
)
SELECT hex AS icao, coalesce(nullif(r, ''), l.registration) AS registration,
    coalesce(nullif(t, ''), l.type) AS type, ownop AS owner, manufacturer, model,
    l.icao IS NOT NULL AS in_registry
FROM seen LEFT JOIN latest l ON l.icao = lower(hex)
