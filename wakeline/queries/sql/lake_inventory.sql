-- Objects and bytes per layer, feed and day.
WITH dated AS (
    SELECT *, try_strptime(
        regexp_extract(object_key, '^[^/]+/[^/]+/(\d{4}/\d\d/\d\d|\d{4}-\d\d-\d\d|day=\d{8})/[^/]+$', 1),
        ['%Y/%m/%d', '%Y-%m-%d', 'day=%Y%m%d']
    )::DATE AS batch_day
    FROM lake_objects
)
SELECT if(batch_day IS NULL, NULL, split_part(object_key, '/', 1)) AS layer,
    if(batch_day IS NULL, NULL, split_part(object_key, '/', 2)) AS feed, batch_day,
    count(*) AS n_objects, count(*) FILTER (object_key LIKE '%.json.gz') AS n_snapshots,
    count(*) FILTER (size_bytes = 0) AS n_empty, sum(size_bytes)::BIGINT AS n_bytes
FROM dated
GROUP BY ALL
