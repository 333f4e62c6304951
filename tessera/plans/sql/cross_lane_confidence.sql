-- Mean imputed confidence of the other lanes at the same time; 0 in one-lane zones.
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
nl AS (SELECT zone_id, COUNT(DISTINCT lane_id) AS n_lanes FROM imp GROUP BY 1),
o AS (
  SELECT imp.*, nl.n_lanes, SUM(prob) OVER t AS s, COUNT(prob) OVER t AS c
  FROM imp JOIN nl USING (zone_id) WINDOW t AS (PARTITION BY zone_id, measurement_start)
)
SELECT zone_id, lane_id, measurement_start,
  CASE WHEN n_lanes = 1 THEN 0.0
       WHEN c - (CASE WHEN prob IS NOT NULL THEN 1 ELSE 0 END) = 0 THEN NULL
       ELSE (s - COALESCE(prob, 0)) / (c - (CASE WHEN prob IS NOT NULL THEN 1 ELSE 0 END)) END AS p1
FROM o
