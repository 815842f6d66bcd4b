-- Addresses linked by chains of shared registrations.
WITH RECURSIVE marks AS (
    SELECT DISTINCT lower(icao) AS icao, upper(trim(registration, ' ')) AS mark FROM registry_history
),
usable AS (
    SELECT * FROM marks WHERE mark <> '' QUALIFY count(*) OVER (PARTITION BY mark) <= 10
),
reach AS (
    SELECT icao, icao AS other FROM marks
    UNION
    SELECT reach.icao, b.icao FROM reach JOIN usable a ON a.icao = other JOIN usable b USING (mark)
),
members AS (
    SELECT icao, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY icao
),
counted AS (
    SELECT group_id, count(DISTINCT mark) AS n_registrations
    FROM members LEFT JOIN usable USING (icao)
    GROUP BY group_id
)
SELECT icao, group_id, group_size, n_registrations FROM members JOIN counted USING (group_id)
