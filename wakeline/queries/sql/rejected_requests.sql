-- The requests that get no answer.
SELECT request_id, endpoint, icao, day_text, num_results, page,
    CASE WHEN endpoint NOT IN ('list', 'details', 'positions', 'stats', 'co2') THEN 'unknown_endpoint'
        WHEN endpoint NOT IN ('stats', 'co2') THEN if(num_results < 0 OR page < 0, 'negative_paging', NULL)
        WHEN icao IS NULL THEN 'missing_icao'
        WHEN endpoint = 'stats' THEN NULL
        WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') AND year(try_cast(day_text AS DATE)) > 0 THEN NULL
        ELSE 'invalid_day' END AS problem
FROM api_requests
WHERE problem IS NOT NULL
