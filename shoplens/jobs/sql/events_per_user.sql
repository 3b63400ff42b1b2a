-- Event count per user, users with fewer than 500 events.
SELECT user_id, count(*)::BIGINT AS event_count
FROM shop_events
GROUP BY user_id
HAVING count(*) < 500
