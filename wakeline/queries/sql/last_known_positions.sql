-- Each aircraft's newest fresh or stale fix.
WITH keyed AS (
    SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS fresh
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
),
fixes AS (
    SELECT hex, obs_id, ts - coalesce(seen_pos, 0) AS fix_ts, lat, lon, 'fresh' AS fix_kind
    FROM keyed
    WHERE fresh
    UNION ALL
    SELECT hex, obs_id, ts - coalesce(last_position.seen_pos, 0), last_position.lat, last_position.lon, 'stale'
    FROM keyed
    WHERE NOT fresh AND abs(last_position.lat) <= 90 AND abs(last_position.lon) <= 180
),
newest AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (PARTITION BY hex ORDER BY fix_ts DESC, obs_id DESC) = 1
)
SELECT hex AS icao, last_seen_ts, fix_ts, lat, lon, fix_kind
FROM (SELECT hex, max(ts) AS last_seen_ts FROM keyed GROUP BY hex) LEFT JOIN newest USING (hex)
