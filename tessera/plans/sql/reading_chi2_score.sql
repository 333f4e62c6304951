-- Chi-square style score of each valid reading against its zone means.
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
)
SELECT zone_id, lane_id, measurement_start, score FROM s WHERE valid
