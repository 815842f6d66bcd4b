-- Values that make up at least one in 500 of their field.
WITH cells AS (
    SELECT unnest(['hex', 'flight', 'squawk']) AS field, trim(unnest([hex, flight, squawk]), ' ') AS value
    FROM observations
)
SELECT field, value, count(*) AS approx_count, (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS n_total
FROM cells
WHERE value <> ''
GROUP BY field, value
QUALIFY approx_count * 500 >= n_total
