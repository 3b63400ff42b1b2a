-- View, cart and purchase counts per user and category since the cutoff.
SELECT user_id, category_id,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count
FROM shop_events
WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
GROUP BY user_id, category_id
