-- Reported identities that contradict the dump in force.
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
reports AS (
    SELECT obs_id, lower(hex) AS icao, batch_day, r, t,
        (SELECT max(dump_day) FROM registry_history WHERE dump_day <= batch_day) AS dump_day
    FROM observations
),
compared AS (
    SELECT obs_id, icao, batch_day, unnest(['registration', 'type']) AS field,
        upper(trim(unnest([r, t]), ' ')) AS observed_value,
        upper(trim(unnest([registration, type]), ' ')) AS registry_value
    FROM reports JOIN entries USING (icao, dump_day)
)
SELECT icao, batch_day, field, observed_value, registry_value, count(DISTINCT obs_id) AS n_reports
FROM compared
WHERE observed_value <> '' AND registry_value <> '' AND observed_value <> registry_value
GROUP BY ALL
