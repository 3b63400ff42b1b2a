-- Events per exact event type, largest first, ties by type.
SELECT event_type, count(*)::BIGINT AS count
FROM shop_events
GROUP BY event_type
ORDER BY count DESC, event_type
