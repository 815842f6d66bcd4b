-- Runs of manifest names without a file.
WITH manifest AS (
    SELECT slot, printf('%02d%02d%02dZ.json.gz', slot // 720, slot // 12 % 60, slot % 12 * 5) AS file_name
    FROM range(17280) slots(slot)
),
expected AS (
    SELECT feed, batch_day, unnest(range(17280)) AS slot
    FROM (SELECT DISTINCT feed, batch_day FROM raw_snapshots)
),
missing AS (
    SELECT feed, batch_day, file_name,
        slot - row_number() OVER (PARTITION BY feed, batch_day ORDER BY slot) AS run
    FROM expected
    JOIN manifest USING (slot)
    ANTI JOIN (SELECT * FROM raw_snapshots WHERE body <> '') USING (feed, batch_day, file_name)
)
SELECT feed, batch_day, min(file_name) AS first_missing, max(file_name) AS last_missing, count(*) AS n_missing
FROM missing
GROUP BY feed, batch_day, run
