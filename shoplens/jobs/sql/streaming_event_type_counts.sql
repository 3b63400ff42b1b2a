-- Final running count per exact event type.
SELECT event_type, count(*)::BIGINT AS count FROM shop_events GROUP BY event_type
