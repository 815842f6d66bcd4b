-- How each typed day is read.
SELECT day_text, count(*) AS n_requests,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') AND day_text NOT LIKE '0000%'
        THEN try_cast(day_text AS DATE) END AS day,
    epoch(day)::BIGINT AS start_epoch, start_epoch + 86400 AS end_epoch
FROM api_requests
GROUP BY day_text
