-- Centroid and bounding box padded by half a degree, per event type.
SELECT event_type, COUNT(*) AS n, AVG(latitude) AS center_lat, AVG(longitude) AS center_lon,
  MIN(latitude) - 0.5 AS south, MAX(latitude) + 0.5 AS north, MIN(longitude) - 0.5 AS west, MAX(longitude) + 0.5 AS east
FROM (SELECT DISTINCT event_id, event_type, latitude, longitude FROM traffic_events)
WHERE event_type IN ('accidentsAndIncidents','roadwork','precipitation','deviceStatus','obstruction','trafficConditions')
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
GROUP BY 1
