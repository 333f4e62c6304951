-- Share of distinct events per type value, nulls counted in the denominator.
WITH ev AS (SELECT DISTINCT event_id, event_type FROM traffic_events)
SELECT event_type, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM ev) AS share
FROM ev WHERE event_type IS NOT NULL GROUP BY 1
