-- Without line feeds and damaged numbers in the log, each request is one line and comes back as it was.
SELECT client_id, nullif(log_date, '-') AS log_date, nullif(log_time, '-') AS log_time, nullif(url, '-') AS url, response_code, size
FROM access_log
