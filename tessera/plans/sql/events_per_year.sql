-- Distinct events per closing-year string, for closing times starting with 20.
SELECT substr(closed_tstamp, 1, 4) AS year, COUNT(*) AS n
FROM (SELECT DISTINCT event_id, closed_tstamp FROM traffic_events WHERE starts_with(closed_tstamp, '20'))
GROUP BY 1
