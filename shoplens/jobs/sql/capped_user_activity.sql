-- User activity for the 100,000 smallest active user ids.
WITH ev AS (SELECT * FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'),
cohort AS (SELECT DISTINCT user_id FROM ev ORDER BY user_id LIMIT 100000)
SELECT user_id, total_events, view_count, cart_count, purchase_count,
       unique_products_interacted, unique_products_purchased, total_spent,
       CASE WHEN view_count > 0 THEN cart_count::DOUBLE / view_count ELSE 0.0 END AS cart_conversion_rate,
       CASE WHEN cart_count > 0 THEN purchase_count::DOUBLE / cart_count ELSE 0.0 END AS purchase_conversion_rate
FROM (
  SELECT user_id,
         count(*)::BIGINT AS total_events,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
         count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
         count(DISTINCT product_id)::BIGINT AS unique_products_interacted,
         count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS unique_products_purchased,
         coalesce(sum(price::DECIMAL(24, 6)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS total_spent
  FROM ev WHERE user_id IN (SELECT user_id FROM cohort)
  GROUP BY user_id
)
