-- Bronze and silver keys of the archive's files.
WITH placed AS (
    SELECT url, file_name, feed || strftime(batch_day, '/%Y/%m/%d/') AS folder FROM source_files
)
SELECT url, 'bronze/' || folder || file_name AS bronze_key,
    if(file_name LIKE '%.json.gz', 'silver/' || folder || file_name[:-9] || '.parquet', NULL) AS silver_key
FROM placed
