-- The differences between consecutive dumps.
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
compared AS (
    SELECT coalesce(n.dump_day, o.next_day) AS dump_day, coalesce(n.icao, o.icao) AS icao,
        coalesce(o.dump_day, n.previous_day) AS previous_day,
        CASE WHEN o.icao IS NULL THEN 'added' WHEN n.icao IS NULL THEN 'removed' ELSE 'changed' END AS change,
        if(o.manufacturer IS DISTINCT FROM n.manufacturer, ['manufacturer'], [])
            || if(o.model IS DISTINCT FROM n.model, ['model'], [])
            || if(o.owner IS DISTINCT FROM n.owner, ['owner'], [])
            || if(o.ownop IS DISTINCT FROM n.ownop, ['ownop'], [])
            || if(o.registration IS DISTINCT FROM n.registration, ['registration'], [])
            || if(o.type IS DISTINCT FROM n.type, ['type'], []) AS differing,
        o.ownop AS old_ownop, n.ownop AS new_ownop
    FROM dated o FULL JOIN dated n ON o.icao = n.icao AND o.next_day = n.dump_day
)
SELECT dump_day, icao, previous_day, change, if(change = 'changed', differing, []) AS changed_fields,
    old_ownop, new_ownop
FROM compared
WHERE dump_day IS NOT NULL AND previous_day IS NOT NULL AND (change <> 'changed' OR len(differing) > 0)
