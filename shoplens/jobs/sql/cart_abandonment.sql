-- Distinct carting users, purchasing users and their difference.
SELECT carts, purchases, carts - purchases AS abandoned
FROM (
  SELECT count(DISTINCT user_id) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
  FROM shop_events
)
