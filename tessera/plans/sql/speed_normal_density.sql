-- Density of each present speed under a normal fitted with the population deviation.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
s AS (SELECT * FROM r WHERE speed IS NOT NULL AND NOT isnan(speed)),
f AS (SELECT AVG(speed) AS mu, STDDEV_POP(speed) AS sigma FROM s)
SELECT lane_id, measurement_start, speed,
  exp(-(speed - mu) * (speed - mu) / (2 * sigma * sigma)) / (sigma * sqrt(2 * pi())) AS density
FROM s, f
