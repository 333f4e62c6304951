-- Reading cells whose flow is missing, and whether the confidence is missing too.
WITH r AS (SELECT DISTINCT * FROM lane_readings)
SELECT zone_id, lane_id, measurement_start, (prob IS NULL OR isnan(prob)) AS prob_missing
FROM r WHERE flow IS NULL OR isnan(flow)
