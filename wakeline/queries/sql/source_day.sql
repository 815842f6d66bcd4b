-- The source day and directory page of each month in which a feed delivered.
SELECT DISTINCT feed, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS day,
    strftime(day, '%Y/%m/%d') AS date_path, 'https://archive.example/' || feed || '/' || date_path || '/' AS url
FROM observations
