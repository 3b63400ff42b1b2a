-- The eight category codes holding the most products (code of each product's latest event).
WITH ev AS (SELECT * FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'),
latest AS (
  SELECT product_id, category_code FROM (
    SELECT product_id, category_code,
           row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, category_id DESC NULLS LAST,
                              category_code DESC NULLS LAST, brand DESC NULLS LAST) AS rn
    FROM ev)
  WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY products DESC, category_code)::INTEGER AS rank, category_code, products
FROM (SELECT category_code, count(*)::BIGINT AS products FROM latest WHERE category_code IS NOT NULL GROUP BY 1)
ORDER BY rank
LIMIT 8
