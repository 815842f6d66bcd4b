-- What the stream of traffic near emergencies must hold once it has caught up.
WITH located AS (
    SELECT DISTINCT obs_id, feed, hex, ts, lat, lon, emergency FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT a.obs_id AS alarm_obs_id, b.obs_id AS other_obs_id, a.hex AS icao, b.hex AS other_icao,
    2 * 3440.065 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_nm
FROM located a JOIN located b ON a.feed = b.feed AND abs(a.ts - b.ts) <= 10
WHERE a.emergency <> 'none' AND lower(a.hex) <> lower(b.hex) AND distance_nm <= 10
