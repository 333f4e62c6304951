-- Per trial, its event count for each of the six types (years play no part).
WITH ev AS (
  SELECT DISTINCT event_id, event_type, latitude, longitude FROM traffic_events
  WHERE event_type IN ('accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions')
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
),
pairs AS (
  SELECT t.trial_id, ev.event_type FROM ev JOIN prediction_trials t
    ON t.nw_lon <= ev.longitude AND ev.longitude <= t.se_lon AND t.se_lat <= ev.latitude AND ev.latitude <= t.nw_lat
)
SELECT t.trial_id,
  COUNT(p.event_type) FILTER (WHERE p.event_type = 'accidentsAndIncidents') AS accidentsAndIncidents,
  COUNT(p.event_type) FILTER (WHERE p.event_type = 'roadwork') AS roadwork,
  COUNT(p.event_type) FILTER (WHERE p.event_type = 'precipitation') AS precipitation,
  COUNT(p.event_type) FILTER (WHERE p.event_type = 'deviceStatus') AS deviceStatus,
  COUNT(p.event_type) FILTER (WHERE p.event_type = 'obstruction') AS obstruction,
  COUNT(p.event_type) FILTER (WHERE p.event_type = 'trafficConditions') AS trafficConditions
FROM prediction_trials t LEFT JOIN pairs p USING (trial_id)
GROUP BY t.trial_id
