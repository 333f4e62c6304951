-- Ridge on year with alpha 15 when more than five training years saw events, else 30; clamped at 0.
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
),
grid AS (
  SELECT t.trial_id, ty.event_type, y.year
  FROM prediction_trials t
  CROSS JOIN (SELECT unnest(['accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions']) AS event_type) ty
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2003, 2015)) y
),
panel AS (
  SELECT g.trial_id, g.event_type, g.year, COALESCE(c.n, 0) AS n
  FROM grid g LEFT JOIN counts c USING (trial_id, event_type, year)
),
m AS (
  SELECT trial_id, event_type,
    AVG(year) FILTER (WHERE year <= 2013) AS xbar, AVG(n) FILTER (WHERE year <= 2013) AS ybar,
    REGR_SXX(n, year) FILTER (WHERE year <= 2013) AS sxx, REGR_SXY(n, year) FILTER (WHERE year <= 2013) AS sxy,
    CASE WHEN COUNT(*) FILTER (WHERE year <= 2013 AND n > 0) > 5 THEN 15.0 ELSE 30.0 END AS alpha,
    MAX(n) FILTER (WHERE year = 2014) AS actual
  FROM panel GROUP BY 1, 2
)
SELECT trial_id, event_type, alpha, GREATEST(0.0, ybar + (2014 - xbar) * sxy / (sxx + alpha)) AS forecast, actual FROM m
