-- Addresses without their tildes.
SELECT hex, count(*) AS n_reports, trim(coalesce(hex, ''), '~') AS icao FROM observations GROUP BY hex
