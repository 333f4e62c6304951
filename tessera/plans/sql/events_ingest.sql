-- Accepted distinct events: exact type, located point, closing time in either export format, years 2000-2099.
WITH ev AS (SELECT DISTINCT * FROM traffic_events),
p AS (
  SELECT *, COALESCE(
    CASE WHEN regexp_full_match(closed_tstamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(closed_tstamp, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(closed_tstamp, '[0-9]{4}/[0-9]{2}/[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(closed_tstamp, '%Y/%m/%dT%H:%M:%S') END) AS closed_ts
  FROM ev
)
SELECT event_id, event_type, closed_ts, CAST(year(closed_ts) AS INTEGER) AS year, latitude, longitude,
  CASE WHEN isfinite(number_of_responders) THEN number_of_responders END AS responders
FROM p
WHERE event_type IN ('accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions')
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND closed_ts IS NOT NULL AND year(closed_ts) BETWEEN 2000 AND 2099
