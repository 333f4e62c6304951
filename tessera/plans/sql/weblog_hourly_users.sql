-- Distinct clients per hour of 01/May/2016.
SELECT CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, COUNT(DISTINCT client_id) AS users
FROM access_log WHERE log_date = '01/May/2016' GROUP BY 1
