-- Per trial with a month, events closed in that month of each year 2003..2014, zeros included.
WITH ev AS (
  SELECT DISTINCT event_id, event_type, CAST(substr(closed_tstamp, 1, 4) AS INTEGER) AS year,
    CAST(substr(closed_tstamp, 6, 2) AS INTEGER) AS month, latitude, longitude
  FROM traffic_events
  WHERE event_type IN ('accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions')
    AND regexp_matches(closed_tstamp, '^[0-9]{4}.[0-9]{2}')
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
),
counts AS (
  SELECT t.trial_id, ev.event_type, ev.year, COUNT(*) AS n
  FROM ev JOIN prediction_trials t
    ON t.nw_lon <= ev.longitude AND ev.longitude <= t.se_lon AND t.se_lat <= ev.latitude AND ev.latitude <= t.nw_lat
   AND ev.month = t.month
  GROUP BY 1, 2, 3
),
grid AS (
  SELECT t.trial_id, t.month, ty.event_type, y.year
  FROM prediction_trials t
  CROSS JOIN (SELECT unnest(['accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions']) AS event_type) ty
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2003, 2015)) y
  WHERE t.month IS NOT NULL
)
SELECT g.trial_id, g.month, g.event_type, g.year, COALESCE(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (trial_id, event_type, year)
