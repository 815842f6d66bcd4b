-- What a download of every name on the grid stores.
WITH manifest AS (
    SELECT slot, printf('%02d%02d%02dZ.json.gz', slot // 720, slot // 12 % 60, slot % 12 * 5) AS file_name
    FROM range(17280) slots(slot)
),
answers AS (
    SELECT *, slot IS NOT NULL AS asked,
        asked AND status IS NOT DISTINCT FROM 200 AS landed
    FROM source_files LEFT JOIN manifest USING (file_name)
)
SELECT feed, batch_day, count(*) FILTER (landed) AS n_files,
    coalesce(sum(octet_length(content)) FILTER (landed), 0)::BIGINT AS n_bytes,
    coalesce(list(file_name ORDER BY file_name) FILTER (landed), []) AS files,
    count(*) FILTER (asked AND NOT landed) AS n_failed, 17280 - count(*) FILTER (asked) AS n_absent
FROM answers
GROUP BY feed, batch_day
