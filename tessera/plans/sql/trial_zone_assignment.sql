-- Zone of the smallest lane_id inside each box; boxes without a lane are absent.
SELECT t.trial_id, MIN(l.lane_id) AS lane_id, arg_min(l.zone_id, l.lane_id) AS zone_id
FROM prediction_trials t JOIN lane_inventory l
  ON t.nw_lon <= l.longitude AND l.longitude <= t.se_lon AND t.se_lat <= l.latitude AND l.latitude <= t.nw_lat
GROUP BY 1
