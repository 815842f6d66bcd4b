-- Labelled map markers.
SELECT DISTINCT obs_id, feed, ts, lat, lon, coalesce(flight, 'N/A') AS flight,
    coalesce(alt_baro, 'N/A') AS altitude, coalesce(gs, 'N/A') AS speed, coalesce(t, 'N/A') AS type
FROM observations
WHERE lat IS NOT NULL AND lon IS NOT NULL
