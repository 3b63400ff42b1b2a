-- Per user-product counts, score and last interaction since the cutoff.
SELECT user_id, product_id, view_count, cart_count, purchase_count,
       (view_count + 3 * cart_count + 5 * purchase_count)::BIGINT AS interaction_score, last_interaction
FROM (
  SELECT user_id, product_id,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
         count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
         max(event_time) AS last_interaction
  FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
  GROUP BY user_id, product_id
)
