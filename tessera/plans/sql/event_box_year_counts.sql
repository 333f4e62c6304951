-- Events of the six types per box and closing year: a plain range join.
WITH ev AS (
  SELECT DISTINCT event_id, event_type, closed_tstamp, CAST(substr(closed_tstamp, 1, 4) AS INTEGER) AS year, latitude, longitude
  FROM traffic_events
  WHERE event_type IN ('accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions')
    AND regexp_matches(closed_tstamp, '^[0-9]{4}')
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
),
boxes AS (
  SELECT * FROM prediction_trials
  WHERE NOT isnan(nw_lat) AND NOT isnan(nw_lon) AND NOT isnan(se_lat) AND NOT isnan(se_lon)
),
counts AS (
  SELECT b.trial_id, ev.event_type, ev.year, COUNT(*) AS n
  FROM ev JOIN boxes b
    ON b.nw_lon <= ev.longitude AND ev.longitude <= b.se_lon AND b.se_lat <= ev.latitude AND ev.latitude <= b.nw_lat
  GROUP BY 1, 2, 3
)
SELECT trial_id, event_type, year, n FROM counts
