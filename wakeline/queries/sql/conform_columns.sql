-- Registry entries in the shape of the served aircraft.
SELECT icao, registration, type, owner, manufacturer, model FROM registry_history
