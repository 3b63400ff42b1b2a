-- Distinct viewers, carters and purchasers per calendar day.
SELECT CAST(event_time AS DATE) AS day,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view')::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'cart')::BIGINT AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchasers
FROM shop_events
GROUP BY 1
ORDER BY 1
