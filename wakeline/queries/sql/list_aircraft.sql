-- The requested pages of seen identities.
WITH asked AS (
    SELECT request_id, icao, coalesce(num_results, 100)::BIGINT AS size, coalesce(page, 0)::BIGINT AS page_no
    FROM api_requests
    WHERE endpoint = 'list' AND size >= 0 AND page_no >= 0
),
entries AS (
    SELECT row_number() OVER (ORDER BY hex, r NULLS LAST, t NULLS LAST) - 1 AS row_no,
        hex AS icao, r AS registration, t AS type
    FROM (SELECT DISTINCT hex, r, t FROM observations WHERE hex IS NOT NULL)
)
SELECT request_id, entries.*
FROM asked JOIN entries ON row_no >= page_no * size AND row_no < (page_no + 1) * size
