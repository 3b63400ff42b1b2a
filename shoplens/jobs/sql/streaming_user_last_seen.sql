-- Per user first and last event time and event count.
SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*)::BIGINT AS events
FROM shop_events
GROUP BY user_id
