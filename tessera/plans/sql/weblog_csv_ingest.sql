-- The access log as it was; a text of one dash marks a missing field.
SELECT client_id, nullif(log_date, '-') AS log_date, nullif(log_time, '-') AS log_time, nullif(url, '-') AS url, response_code, size
FROM access_log
