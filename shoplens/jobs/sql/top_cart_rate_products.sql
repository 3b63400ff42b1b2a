-- The ten products with more than 100 views and the highest cart rate.
SELECT row_number() OVER (ORDER BY cart_rate DESC, product_id)::INTEGER AS rank,
       product_id, view_count, cart_count, cart_rate
FROM (
  SELECT product_id, view_count, cart_count, cart_count::DOUBLE / view_count AS cart_rate
  FROM (SELECT product_id,
               count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
               count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count
        FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00' GROUP BY product_id)
  WHERE view_count > 100
)
ORDER BY rank
LIMIT 10
