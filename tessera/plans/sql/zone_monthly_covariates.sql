-- Mean present flow, speed and occupancy per zone, year and month.
WITH r AS (SELECT DISTINCT * FROM lane_readings)
SELECT zone_id, CAST(substr(measurement_start, 1, 4) AS INTEGER) AS year, CAST(substr(measurement_start, 6, 2) AS INTEGER) AS month,
  AVG(flow) FILTER (WHERE NOT isnan(flow)) AS mean_flow, AVG(speed) FILTER (WHERE NOT isnan(speed)) AS mean_speed,
  AVG(occupancy) FILTER (WHERE NOT isnan(occupancy)) AS mean_occupancy
FROM r GROUP BY 1, 2, 3
