-- Yearly zone covariates plus 2015 and 2016 rows filled with the zone's column means.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
y AS (
  SELECT zone_id, CAST(substr(measurement_start, 1, 4) AS INTEGER) AS year,
    AVG(flow) FILTER (WHERE NOT isnan(flow)) AS mean_flow, AVG(speed) FILTER (WHERE NOT isnan(speed)) AS mean_speed,
    AVG(occupancy) FILTER (WHERE NOT isnan(occupancy)) AS mean_occupancy
  FROM r GROUP BY 1, 2
),
m AS (SELECT zone_id, AVG(mean_flow) AS mean_flow, AVG(mean_speed) AS mean_speed, AVG(mean_occupancy) AS mean_occupancy FROM y GROUP BY 1)
SELECT zone_id, year, mean_flow, mean_speed, mean_occupancy, false AS padded FROM y
UNION ALL
SELECT m.zone_id, f.year, m.mean_flow, m.mean_speed, m.mean_occupancy, true
FROM m CROSS JOIN (SELECT 2015 AS year UNION ALL SELECT 2016) f
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.zone_id = m.zone_id AND y.year = f.year)
