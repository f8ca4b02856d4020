-- UTC fetch time to local wall clock (UTC+9), cut to the second.
SELECT fetched_at, date_trunc('second', fetched_at + INTERVAL 9 HOUR) AS local_time
FROM (SELECT DISTINCT fetched_at FROM feed_pages)
