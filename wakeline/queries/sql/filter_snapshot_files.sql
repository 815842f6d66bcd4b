-- The raw files that are named like snapshots.
SELECT file_path, feed, batch_day, file_name FROM raw_snapshots WHERE file_name LIKE '%.json.gz'
