-- The served aircraft with a key-only row for every unknown address.
WITH referred AS (
    SELECT icao FROM stored_positions UNION SELECT hex FROM observations
)
SELECT *, false AS inserted FROM aircraft
UNION ALL BY NAME
SELECT icao, true AS inserted FROM referred ANTI JOIN aircraft USING (icao) WHERE icao IS NOT NULL
