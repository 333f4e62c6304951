-- Occupancy sum over (count + 1) per right-closed width-20 speed bin.
WITH r AS (SELECT DISTINCT * FROM lane_readings),
bins AS (SELECT -100.0 + 20.0 * k AS bin_lo, -80.0 + 20.0 * k AS bin_hi FROM range(0, 14) t(k))
SELECT b.bin_lo, b.bin_hi,
  COALESCE(SUM(r.occupancy) FILTER (WHERE NOT isnan(r.occupancy)), 0)
    / (COUNT(r.occupancy) FILTER (WHERE NOT isnan(r.occupancy)) + 1) AS value
FROM bins b LEFT JOIN r ON NOT isnan(r.speed) AND r.speed > b.bin_lo AND r.speed <= b.bin_hi
GROUP BY 1, 2
