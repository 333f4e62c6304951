-- Pearson correlation of hourly distinct users and bytes on 01/May/2016.
WITH h AS (
  SELECT CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, SUM(size) AS bytes, COUNT(DISTINCT client_id) AS users
  FROM access_log WHERE log_date = '01/May/2016' GROUP BY 1
)
SELECT COUNT(*) AS n_hours,
  CASE WHEN COUNT(*) >= 2 AND VAR_POP(users) > 0 AND VAR_POP(bytes) > 0 THEN CORR(users, bytes) END AS corr
FROM h WHERE bytes IS NOT NULL
