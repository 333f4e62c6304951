-- Flow and confidence estimated from the lane's near previous and next readings.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
i AS (
  SELECT zone_id, lane_id, measurement_start,
    CASE WHEN isnan(flow) THEN NULL ELSE flow END AS f, CASE WHEN isnan(prob) THEN NULL ELSE prob END AS p
  FROM r
),
w AS (
  SELECT *, SUM(f * p) OVER t AS sfp, SUM(p) OVER t AS sp, AVG(p) OVER t AS pm
  FROM i WINDOW t AS (PARTITION BY zone_id, measurement_start)
),
imp AS (
  SELECT zone_id, lane_id, measurement_start,
    CAST(ceil(round(COALESCE(f, CASE WHEN sp > 0 THEN COALESCE(sfp, 0) / sp ELSE 0 END), 6)) AS BIGINT) AS flow,
    COALESCE(p, pm) AS prob, f IS NULL AS flow_was_missing
  FROM w
),
g AS (SELECT *, CAST(strptime(measurement_start, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS ts, COALESCE(prob, 0) AS pp FROM imp),
n AS (
  SELECT *,
    COALESCE(date_diff('second', LAG(ts) OVER t, ts) < 600, false) AS an,
    COALESCE(date_diff('second', ts, LEAD(ts) OVER t) < 600, false) AS bn,
    LAG(flow) OVER t AS fa, LEAD(flow) OVER t AS fb, LAG(pp) OVER t AS pa, LEAD(pp) OVER t AS pb
  FROM g WINDOW t AS (PARTITION BY lane_id ORDER BY measurement_start)
)
SELECT zone_id, lane_id, measurement_start,
  CASE WHEN an AND bn THEN CAST(ceil(round(pa / (pa + pb + 1) * fa + (1 - pa / (pa + pb + 1)) * fb, 6)) AS BIGINT)
       WHEN an THEN fa WHEN bn THEN fb ELSE flow END AS f2,
  CASE WHEN an AND bn THEN LEAST(pa, pb) WHEN an THEN pa WHEN bn THEN pb ELSE pp END AS p2
FROM n
