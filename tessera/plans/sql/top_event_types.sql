-- The five most frequent event types, ties by name.
WITH c AS (
  SELECT event_type, COUNT(*) AS n FROM (SELECT DISTINCT event_id, event_type FROM traffic_events)
  WHERE event_type IS NOT NULL GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, event_type COLLATE "C") AS INTEGER) AS rank, event_type, n
FROM c ORDER BY n DESC, event_type COLLATE "C" LIMIT 5
