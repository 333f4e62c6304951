-- Mean finite responder count per event type as written.
SELECT event_type, COUNT(*) AS n, AVG(number_of_responders) AS mean_responders
FROM (SELECT DISTINCT event_id, event_type, number_of_responders FROM traffic_events)
WHERE event_type IS NOT NULL AND number_of_responders IS NOT NULL AND isfinite(number_of_responders)
GROUP BY 1
