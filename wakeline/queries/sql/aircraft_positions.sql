-- The requested pages of tracks.
WITH asked AS (
    SELECT request_id, icao, coalesce(num_results, 1000)::BIGINT AS size, coalesce(page, 0)::BIGINT AS page_no
    FROM api_requests
    WHERE endpoint = 'positions' AND size >= 0 AND page_no >= 0
),
entries AS (
    SELECT row_number() OVER (PARTITION BY hex ORDER BY ts, lat NULLS LAST, lon NULLS LAST) - 1 AS row_no,
        hex AS icao, ts, lat, lon
    FROM observations
    WHERE hex IS NOT NULL AND ts IS NOT NULL
)
SELECT request_id, entries.*
FROM asked JOIN entries
    ON asked.icao = entries.icao AND row_no >= page_no * size AND row_no < (page_no + 1) * size
