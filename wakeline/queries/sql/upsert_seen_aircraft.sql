-- The served aircraft after upserting each one's first report of its latest batch.
WITH seen AS (
    SELECT hex, r, t FROM observations
    WHERE hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hex ORDER BY batch_day DESC, obs_id) = 1
)
SELECT coalesce(icao, hex) AS icao, if(hex IS NULL, a.registration, r) AS registration,
    if(hex IS NULL, a.type, t) AS type, owner, manufacturer, model,
    CASE WHEN a.icao IS NULL THEN 'inserted'
        WHEN hex IS NOT NULL AND (r IS DISTINCT FROM a.registration OR t IS DISTINCT FROM a.type) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM aircraft a FULL JOIN seen ON a.icao = hex
