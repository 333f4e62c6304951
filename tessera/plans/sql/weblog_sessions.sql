-- Runs of one client's requests by time; a pause of more than 30 minutes starts a new one.
WITH requests AS (
  SELECT client_id, size, try_strptime(log_date || ' ' || log_time, '%d/%b/%Y %H:%M:%S') AS ts FROM access_log
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, false)::INT AS starts FROM requests WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY client_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY client_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT client_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests, sum(size)::BIGINT AS bytes
FROM numbered GROUP BY client_id, visit
