-- Distinct readings per zone split into incomplete, valid and invalid.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
c AS (
  SELECT zone_id,
    (flow IS NOT NULL AND NOT isnan(flow) AND speed IS NOT NULL AND NOT isnan(speed)
     AND occupancy IS NOT NULL AND NOT isnan(occupancy)) AS complete,
    ((flow > 0 AND speed > 0 AND occupancy >= 0 AND occupancy <= 100)
     OR (flow = 0 AND speed = 0 AND (occupancy = 0 OR occupancy = 100))) AS plausible
  FROM r
)
SELECT zone_id, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE NOT complete) AS n_incomplete,
  COUNT(*) FILTER (WHERE complete AND plausible) AS n_valid, COUNT(*) FILTER (WHERE complete AND NOT plausible) AS n_invalid
FROM c GROUP BY 1
