-- Registry entries without nulls.
SELECT entry_id, dump_day, icao,
    coalesce(registration, '') AS registration, coalesce(type, '') AS type,
    coalesce(manufacturer, '') AS manufacturer, coalesce(model, '') AS model,
    coalesce(ownop, '') AS ownop, coalesce(owner, '') AS owner
FROM registry_history
