-- Carted products that were neither bought nor removed at or after the latest cart event.
WITH carts AS (
  SELECT user_id, product_id, max(event_time) AS cart_time FROM shop_events WHERE event_type = 'cart' GROUP BY ALL
)
SELECT c.user_id, c.product_id, c.cart_time,
       (SELECT max(e.price) FROM shop_events e
        WHERE e.event_type = 'cart' AND e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_time = c.cart_time) AS price
FROM carts c
WHERE NOT EXISTS (
  SELECT 1 FROM shop_events e
  WHERE e.event_type IN ('purchase', 'remove_from_cart')
    AND e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_time >= c.cart_time)
