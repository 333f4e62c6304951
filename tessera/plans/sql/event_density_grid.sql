-- Events per 0.1-degree cell, cells taken on the printed decimal value of each coordinate.
SELECT CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS BIGINT) AS lat_cell,
       CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS BIGINT) AS lon_cell,
       COUNT(*) AS n
FROM (SELECT DISTINCT event_id, latitude, longitude FROM traffic_events)
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
GROUP BY 1, 2
