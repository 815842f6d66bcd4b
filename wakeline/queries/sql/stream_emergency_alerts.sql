-- What the stream of alerts must hold once it has caught up.
WITH alerts AS (
    SELECT hex AS icao, emergency, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS event_day, ts AS first_ts,
        max(ts) OVER (PARTITION BY hex, emergency, event_day) AS last_ts, squawk, lat, lon
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND emergency <> 'none'
    QUALIFY row_number() OVER (PARTITION BY hex, emergency, event_day ORDER BY ts, obs_id) = 1
)
SELECT alerts.*, registration, type, owner FROM alerts LEFT JOIN aircraft USING (icao)
