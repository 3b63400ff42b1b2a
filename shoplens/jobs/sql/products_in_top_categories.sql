-- Products (latest code, median price) in the eight largest categories.
WITH ev AS (SELECT * FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'),
latest AS (
  SELECT product_id, category_code FROM (
    SELECT product_id, category_code,
           row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, category_id DESC NULLS LAST,
                              category_code DESC NULLS LAST, brand DESC NULLS LAST) AS rn
    FROM ev)
  WHERE rn = 1
),
prices AS (SELECT product_id, median(price) AS price FROM ev GROUP BY product_id),
top AS (
  SELECT category_code FROM (SELECT category_code, count(*) AS products FROM latest
                             WHERE category_code IS NOT NULL GROUP BY 1)
  ORDER BY products DESC, category_code LIMIT 8
)
SELECT l.product_id, l.category_code, p.price
FROM latest l JOIN prices p USING (product_id)
WHERE l.category_code IN (SELECT category_code FROM top)
