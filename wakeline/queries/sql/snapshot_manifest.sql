-- How often the archive serves each name of a day.
WITH manifest AS (
    SELECT slot, printf('%02d%02d%02dZ.json.gz', slot // 720, slot // 12 % 60, slot % 12 * 5) AS file_name
    FROM range(17280) slots(slot)
)
SELECT slot, file_name, count(*) FILTER (status = 200) AS n_served
FROM manifest LEFT JOIN source_files USING (file_name)
GROUP BY ALL
