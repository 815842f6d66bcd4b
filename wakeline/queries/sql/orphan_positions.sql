-- Addresses of positions that are not served.
WITH children AS (
    SELECT 'stored_positions' AS child_table, icao, ts FROM stored_positions
    UNION ALL
    SELECT 'observations', hex, ts FROM observations
)
SELECT child_table, icao, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    (SELECT min(a.icao) FROM aircraft a WHERE trim(lower(a.icao), '~') = trim(lower(c.icao), '~')) AS near_match
FROM children c ANTI JOIN aircraft USING (icao)
WHERE icao IS NOT NULL
GROUP BY child_table, c.icao
