-- Type and present-value count of every raw event column.
SELECT * FROM (
  SELECT 'event_id' AS column_name, 'string' AS data_type, COUNT(event_id) AS non_null, COUNT(*) AS rows FROM traffic_events
  UNION ALL SELECT 'event_description', 'string', COUNT(event_description), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'created_tstamp', 'string', COUNT(created_tstamp), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'confirmed_tstamp', 'string', COUNT(confirmed_tstamp), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'closed_tstamp', 'string', COUNT(closed_tstamp), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'event_type', 'string', COUNT(event_type), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'latitude', 'double', COUNT(*) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'longitude', 'double', COUNT(*) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'number_of_responders', 'double', COUNT(*) FILTER (WHERE number_of_responders IS NOT NULL AND NOT isnan(number_of_responders)), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'agency', 'string', COUNT(agency), COUNT(*) FROM traffic_events
  UNION ALL SELECT 'road', 'string', COUNT(road), COUNT(*) FROM traffic_events
)
