-- Identities that are served or were seen.
SELECT icao, registration, type FROM aircraft UNION SELECT hex, r, t FROM observations WHERE hex IS NOT NULL
