-- Served aircraft with their fuel rate.
SELECT icao, type, galph, category FROM aircraft LEFT JOIN fuel_rates ON aircraft_type = nullif(type, '')
