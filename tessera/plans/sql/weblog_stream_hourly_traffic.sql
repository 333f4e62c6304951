-- Requests and bytes per day and hour over the whole log.
SELECT log_date, CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, COUNT(*) AS requests, SUM(size) AS bytes
FROM access_log GROUP BY 1, 2
