-- Served positions of unknown aircraft.
SELECT id, icao, ts FROM stored_positions ANTI JOIN aircraft USING (icao) WHERE icao IS NOT NULL
