-- Events of a user with a product after the previous purchase and up to this one.
WITH bought AS (
  SELECT user_id, product_id, event_time AS purchased_at,
         lag(event_time) OVER (PARTITION BY user_id, product_id ORDER BY event_time) AS previous
  FROM (SELECT DISTINCT user_id, product_id, event_time FROM shop_events WHERE event_type = 'purchase')
)
SELECT b.user_id, b.product_id, b.purchased_at,
       min(e.event_time) FILTER (WHERE e.event_type = 'view') AS first_viewed_at,
       count(DISTINCT e.event_time) FILTER (WHERE e.event_type = 'view') AS views,
       count(DISTINCT e.user_session) AS sessions,
       (epoch_us(b.purchased_at) - epoch_us(min(e.event_time) FILTER (WHERE e.event_type = 'view'))) // 1000000 AS seconds_to_purchase
FROM bought b JOIN shop_events e
  ON e.user_id = b.user_id AND e.product_id = b.product_id AND e.event_time <= b.purchased_at
 AND (b.previous IS NULL OR e.event_time > b.previous)
GROUP BY 1, 2, 3
