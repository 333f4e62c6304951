-- Wide yearly panel: one count column per year 2003..2014 for every trial and type.
WITH ev AS (
  SELECT DISTINCT event_id, event_type, CAST(substr(closed_tstamp, 1, 4) AS INTEGER) AS year, latitude, longitude
  FROM traffic_events
  WHERE event_type IN ('accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions')
    AND regexp_matches(closed_tstamp, '^[0-9]{4}')
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
),
counts AS (
  SELECT t.trial_id, ev.event_type, ev.year, COUNT(*) AS n
  FROM ev JOIN prediction_trials t
    ON t.nw_lon <= ev.longitude AND ev.longitude <= t.se_lon AND t.se_lat <= ev.latitude AND ev.latitude <= t.nw_lat
  GROUP BY 1, 2, 3
),
grid AS (
  SELECT t.trial_id, ty.event_type
  FROM prediction_trials t
  CROSS JOIN (SELECT unnest(['accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions']) AS event_type) ty
)
SELECT g.trial_id, g.event_type,
  COALESCE(SUM(n) FILTER (WHERE year = 2003), 0) AS y2003, COALESCE(SUM(n) FILTER (WHERE year = 2004), 0) AS y2004,
  COALESCE(SUM(n) FILTER (WHERE year = 2005), 0) AS y2005, COALESCE(SUM(n) FILTER (WHERE year = 2006), 0) AS y2006,
  COALESCE(SUM(n) FILTER (WHERE year = 2007), 0) AS y2007, COALESCE(SUM(n) FILTER (WHERE year = 2008), 0) AS y2008,
  COALESCE(SUM(n) FILTER (WHERE year = 2009), 0) AS y2009, COALESCE(SUM(n) FILTER (WHERE year = 2010), 0) AS y2010,
  COALESCE(SUM(n) FILTER (WHERE year = 2011), 0) AS y2011, COALESCE(SUM(n) FILTER (WHERE year = 2012), 0) AS y2012,
  COALESCE(SUM(n) FILTER (WHERE year = 2013), 0) AS y2013, COALESCE(SUM(n) FILTER (WHERE year = 2014), 0) AS y2014
FROM grid g LEFT JOIN counts c USING (trial_id, event_type)
GROUP BY 1, 2
