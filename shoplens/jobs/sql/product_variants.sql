-- Product statistics fanned out over every attribute and price variant.
WITH ev AS (SELECT * FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'),
stats AS (
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
         count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
         count(DISTINCT user_id)::BIGINT AS unique_users,
         median(price) AS median_price
  FROM ev GROUP BY product_id
),
variants AS (SELECT DISTINCT product_id, category_id, category_code, brand, price FROM ev)
SELECT v.product_id, v.category_id, v.category_code, v.brand,
       coalesce(s.median_price, v.price) AS price,
       s.view_count, s.cart_count, s.purchase_count, s.unique_users,
       CASE WHEN s.view_count > 0 THEN s.cart_count::DOUBLE / s.view_count ELSE 0.0 END AS cart_rate,
       CASE WHEN s.cart_count > 0 THEN s.purchase_count::DOUBLE / s.cart_count ELSE 0.0 END AS purchase_rate
FROM variants v LEFT JOIN stats s ON s.product_id = v.product_id
