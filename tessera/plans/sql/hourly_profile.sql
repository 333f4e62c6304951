-- Mean speed, flow and occupancy per hour of day (text between T and the first colon).
WITH r AS (SELECT DISTINCT * FROM lane_readings)
SELECT CAST(split_part(split_part(measurement_start, 'T', 2), ':', 1) AS INTEGER) AS hour, COUNT(*) AS n_rows,
  AVG(speed) FILTER (WHERE NOT isnan(speed)) AS mean_speed,
  AVG(flow) FILTER (WHERE NOT isnan(flow)) AS mean_flow,
  AVG(occupancy) FILTER (WHERE NOT isnan(occupancy)) AS mean_occupancy
FROM r GROUP BY 1
