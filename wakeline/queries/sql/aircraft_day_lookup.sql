-- The served positions of the factory address on 2023-12-01.
SELECT id, row_number() OVER (ORDER BY ts, id) - 1 AS row_no, icao, ts, lat, lon, altitude_baro, ground_speed
FROM stored_positions
WHERE icao = '000001' AND ts >= epoch(DATE '2023-12-01') AND ts < epoch(DATE '2023-12-02')
