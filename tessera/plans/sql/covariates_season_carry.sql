-- Monthly zone covariates plus 2015 and the first half of 2016 copied from the last full year.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
mo AS (
  SELECT zone_id, CAST(substr(measurement_start, 1, 4) AS INTEGER) AS year, CAST(substr(measurement_start, 6, 2) AS INTEGER) AS month,
    AVG(flow) FILTER (WHERE NOT isnan(flow)) AS mean_flow, AVG(speed) FILTER (WHERE NOT isnan(speed)) AS mean_speed,
    AVG(occupancy) FILTER (WHERE NOT isnan(occupancy)) AS mean_occupancy
  FROM r GROUP BY 1, 2, 3
),
fy AS (
  SELECT zone_id, MAX(year) AS src FROM (SELECT zone_id, year FROM mo GROUP BY 1, 2 HAVING COUNT(DISTINCT month) = 12) GROUP BY 1
),
want AS (
  SELECT 2015 AS year, m AS month FROM range(1, 13) t(m) UNION ALL SELECT 2016, m FROM range(1, 7) t(m)
)
SELECT zone_id, year, month, mean_flow, mean_speed, mean_occupancy, false AS carried FROM mo
UNION ALL
SELECT fy.zone_id, w.year, CAST(w.month AS INTEGER), mo.mean_flow, mo.mean_speed, mo.mean_occupancy, true
FROM fy CROSS JOIN want w JOIN mo ON mo.zone_id = fy.zone_id AND mo.year = fy.src AND mo.month = w.month
WHERE NOT EXISTS (SELECT 1 FROM mo x WHERE x.zone_id = fy.zone_id AND x.year = w.year AND x.month = w.month)
