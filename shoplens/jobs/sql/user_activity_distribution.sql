-- Users per event count among users with fewer than 500 events.
SELECT event_count, count(*)::BIGINT AS users
FROM (SELECT user_id, count(*)::BIGINT AS event_count FROM shop_events GROUP BY user_id HAVING count(*) < 500)
GROUP BY event_count
ORDER BY event_count
