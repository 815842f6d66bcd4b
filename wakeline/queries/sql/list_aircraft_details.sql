-- The requested pages of served aircraft that were seen.
WITH asked AS (
    SELECT request_id, icao, coalesce(num_results, 100)::BIGINT AS size, coalesce(page, 0)::BIGINT AS page_no
    FROM api_requests
    WHERE endpoint = 'details' AND size >= 0 AND page_no >= 0
),
entries AS (
    SELECT row_number() OVER (ORDER BY icao) - 1 AS row_no, *
    FROM aircraft
    WHERE icao IN (SELECT hex FROM observations)
)
SELECT request_id, entries.*
FROM asked JOIN entries ON row_no >= page_no * size AND row_no < (page_no + 1) * size
