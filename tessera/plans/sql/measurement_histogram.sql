-- Share of distinct readings per right-closed width-20 bin, every bin listed.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
edges AS (
  SELECT 'flow' AS measure, -50.0 AS lo, 17 AS nb UNION ALL SELECT 'speed', -100.0, 14 UNION ALL SELECT 'occupancy', -10.0, 15
),
bins AS (SELECT measure, lo + 20.0 * k AS bin_lo, lo + 20.0 * (k + 1) AS bin_hi FROM edges, range(0, 17) t(k) WHERE k < nb),
v AS (
  SELECT 'flow' AS measure, flow AS x FROM r UNION ALL SELECT 'speed', speed FROM r UNION ALL SELECT 'occupancy', occupancy FROM r
)
SELECT b.measure, b.bin_lo, b.bin_hi, COUNT(v.x) AS count, COUNT(v.x) / (SELECT COUNT(*) FROM r) AS share
FROM bins b LEFT JOIN v ON v.measure = b.measure AND NOT isnan(v.x) AND v.x > b.bin_lo AND v.x <= b.bin_hi
GROUP BY 1, 2, 3
