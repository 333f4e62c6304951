-- Requests answered 404 on 01/May/2016.
SELECT COUNT(*) AS n FROM access_log WHERE log_date = '01/May/2016' AND response_code = 404
