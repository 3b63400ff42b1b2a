-- Box-plot statistics of product prices in the eight largest categories.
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
),
members AS (
  SELECT l.category_code, p.price FROM latest l JOIN prices p USING (product_id)
  WHERE l.category_code IN (SELECT category_code FROM top) AND p.price IS NOT NULL
),
q AS (
  SELECT category_code, count(*)::BIGINT AS products,
         quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM members GROUP BY 1
)
SELECT q.category_code, q.products, q.q1, q.median, q.q3,
       min(m.price) FILTER (WHERE m.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(m.price) FILTER (WHERE m.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       count(*) FILTER (WHERE m.price < q.q1 - 1.5 * (q.q3 - q.q1) OR m.price > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN members m USING (category_code)
GROUP BY q.category_code, q.products, q.q1, q.median, q.q3
