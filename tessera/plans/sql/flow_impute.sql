-- Confidence-weighted fill of missing flows across the lanes of one time, then rounded up.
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
)
SELECT * FROM imp
