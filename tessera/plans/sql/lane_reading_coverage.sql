-- First and last reading, reading count and missing flows per inventory lane.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
p AS (
  SELECT lane_id, MIN(measurement_start) AS first_start, MAX(measurement_start) AS last_start, COUNT(*) AS n_readings,
    COUNT(*) FILTER (WHERE flow IS NULL OR isnan(flow)) AS n_missing_flow
  FROM r GROUP BY 1
)
SELECT l.lane_id, l.zone_id, l.road, p.first_start, p.last_start, COALESCE(p.n_readings, 0) AS n_readings,
  COALESCE(p.n_missing_flow, 0) AS n_missing_flow
FROM lane_inventory l LEFT JOIN p USING (lane_id)
