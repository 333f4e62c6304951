-- Count, mean, sample deviation, min, interpolated quartiles and max of each measure.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
v AS (
  SELECT 'flow' AS measure, flow AS x FROM r UNION ALL SELECT 'speed', speed FROM r UNION ALL SELECT 'occupancy', occupancy FROM r
)
SELECT measure, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, MAX(x) AS max
FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY 1
