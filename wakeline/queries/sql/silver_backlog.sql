-- Bronze files without an up-to-date silver file.
WITH bronze AS (
    SELECT *, CASE WHEN len(string_split(object_key, '/')) = 6
        THEN 'silver/' || object_key[8:-9] || '.parquet' END AS silver_key
    FROM lake_objects
    WHERE object_key LIKE 'bronze/%.json.gz'
)
SELECT b.object_key AS bronze_key, silver_key,
    CASE WHEN silver_key IS NULL THEN 'bad_key' WHEN b.size_bytes = 0 THEN 'empty_bronze'
        WHEN s.object_key IS NULL THEN 'missing' WHEN s.size_bytes = 0 THEN 'empty_silver'
        WHEN s.modified_at < b.modified_at THEN 'stale' END AS reason
FROM bronze b LEFT JOIN lake_objects s ON s.object_key = silver_key
WHERE reason IS NOT NULL
