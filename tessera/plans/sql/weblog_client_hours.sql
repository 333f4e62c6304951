-- Active hours on 01/May/2016 of the 100 lowest client ids seen that day.
WITH d AS (SELECT client_id, CAST(substr(log_time, 1, 2) AS INTEGER) AS hour FROM access_log WHERE log_date = '01/May/2016'),
c AS (SELECT DISTINCT client_id FROM d ORDER BY client_id LIMIT 100)
SELECT DISTINCT d.client_id, d.hour FROM d JOIN c USING (client_id)
