-- Every log line whose date and time parse, with its timestamp.
SELECT client_id, strptime(log_date || ' ' || log_time, '%d/%b/%Y %H:%M:%S') AS ts, url, response_code, size
FROM access_log
WHERE regexp_full_match(log_date, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}') AND regexp_full_match(log_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(log_date || ' ' || log_time, '%d/%b/%Y %H:%M:%S') IS NOT NULL
