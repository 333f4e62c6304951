-- Gaps to the previous and next reading of the same lane, and whether each is under ten minutes.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
g AS (
  SELECT *, CAST(strptime(measurement_start, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS ts FROM r
),
n AS (
  SELECT lane_id, measurement_start,
    CAST(date_diff('second', LAG(ts) OVER t, ts) AS BIGINT) AS prev_gap_s,
    CAST(date_diff('second', ts, LEAD(ts) OVER t) AS BIGINT) AS next_gap_s
  FROM g WINDOW t AS (PARTITION BY lane_id ORDER BY measurement_start)
)
SELECT lane_id, measurement_start, prev_gap_s, next_gap_s,
  COALESCE(prev_gap_s < 600, false) AS prev_near, COALESCE(next_gap_s < 600, false) AS next_near
FROM n
