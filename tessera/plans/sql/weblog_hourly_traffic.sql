-- Requests and bytes per hour of 01/May/2016.
SELECT CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, COUNT(*) AS requests, SUM(size) AS bytes
FROM access_log WHERE log_date = '01/May/2016' GROUP BY 1
