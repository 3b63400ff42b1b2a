-- Distinct attribute and price combinations per product since the cutoff.
SELECT DISTINCT product_id, category_id, category_code, brand, price
FROM shop_events
WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
