-- The months from 2023-11 to 2024-03 with nothing in bronze.
WITH wanted AS (
    SELECT feed, unnest(generate_series(DATE '2023-11-01', DATE '2024-03-01', INTERVAL 1 MONTH))::DATE AS batch_day
    FROM (SELECT DISTINCT feed FROM index_pages)
),
folders AS (
    SELECT *, feed || strftime(batch_day, '/%Y/%m/%d/') AS folder FROM wanted
)
SELECT feed, batch_day, 'https://archive.example/' || folder AS index_url,
    EXISTS (
        SELECT 1 FROM index_pages p WHERE p.feed = f.feed AND p.batch_day = f.batch_day AND html IS NOT NULL
    ) AS has_index
FROM folders f
WHERE NOT EXISTS (
    SELECT 1 FROM lake_objects WHERE starts_with(object_key, 'bronze/' || folder) AND object_key LIKE '%.json.gz'
)
