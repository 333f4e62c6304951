-- Requests, bytes, distinct users and 404s per hour of 01/May/2016.
SELECT CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, COUNT(*) AS requests, SUM(size) AS bytes,
  COUNT(DISTINCT client_id) AS users, COUNT(*) FILTER (WHERE response_code = 404) AS not_found
FROM access_log WHERE log_date = '01/May/2016' GROUP BY 1
