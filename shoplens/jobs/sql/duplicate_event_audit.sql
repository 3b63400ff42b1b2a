-- Exact repeated rows per day: equal in all nine columns, NULL equal to NULL.
WITH copies AS (
  SELECT event_time, count(*) AS n
  FROM shop_events
  GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
)
SELECT CAST(event_time AS DATE) AS event_date,
       sum(n)::BIGINT AS rows,
       count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_groups
FROM copies
GROUP BY 1
ORDER BY 1
