-- Events per calendar day in date order.
SELECT CAST(event_time AS DATE) AS day, count(*)::BIGINT AS events
FROM shop_events
GROUP BY 1
ORDER BY 1
