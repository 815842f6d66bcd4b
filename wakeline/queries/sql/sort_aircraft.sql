-- The served aircraft, numbered by address.
SELECT row_number() OVER (ORDER BY icao) - 1 AS row_no, * FROM aircraft
