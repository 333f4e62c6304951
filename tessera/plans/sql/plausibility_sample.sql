-- Every 100th complete reading per zone: invalid first, then by rising probability.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
c AS (
  SELECT *, ((flow > 0 AND speed > 0 AND occupancy >= 0 AND occupancy <= 100)
     OR (flow = 0 AND speed = 0 AND (occupancy = 0 OR occupancy = 100))) AS valid
  FROM r
  WHERE flow IS NOT NULL AND NOT isnan(flow) AND speed IS NOT NULL AND NOT isnan(speed)
    AND occupancy IS NOT NULL AND NOT isnan(occupancy)
),
mu AS (SELECT zone_id, AVG(flow) AS mf, AVG(speed) AS ms, AVG(occupancy) AS mo FROM c WHERE valid GROUP BY 1),
s AS (
  SELECT c.*, CASE WHEN valid THEN (flow - mf) * (flow - mf) / mf + (speed - ms) * (speed - ms) / ms
    + (occupancy - mo) * (occupancy - mo) / mo END AS score
  FROM c LEFT JOIN mu USING (zone_id)
),
b AS (SELECT *, CASE WHEN valid AND score > 0 THEN CAST(ceil(score / 10) AS BIGINT) - 1 END AS bin FROM s),
zn AS (SELECT zone_id, COUNT(*) AS nz FROM b WHERE valid GROUP BY 1),
bn AS (SELECT zone_id, bin, COUNT(*) AS nb FROM b WHERE valid AND bin IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT b.*, CASE WHEN NOT valid THEN 0.0 WHEN b.bin IS NOT NULL THEN nb / nz END AS probability
  FROM b LEFT JOIN zn USING (zone_id) LEFT JOIN bn ON bn.zone_id = b.zone_id AND bn.bin = b.bin
),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY zone_id ORDER BY valid, probability NULLS LAST, lane_id, measurement_start) - 1 AS position
  FROM p
)
SELECT zone_id, position, lane_id, measurement_start, valid, probability,
  CAST(trunc(flow) AS BIGINT) AS flow, CAST(trunc(speed) AS BIGINT) AS speed, CAST(trunc(occupancy) AS BIGINT) AS occupancy
FROM o WHERE position % 100 = 0
