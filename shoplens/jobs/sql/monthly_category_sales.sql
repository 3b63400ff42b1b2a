-- Purchases counted at level 0 and under each dot-separated prefix of their category.
WITH bought AS (
  SELECT date_trunc('month', event_time)::DATE AS month, user_id, coalesce(price, 0)::DECIMAL(24, 6) AS price,
         string_split(coalesce(category_code, 'unknown'), '.') AS parts
  FROM shop_events WHERE event_type = 'purchase'
), spread AS (
  SELECT *, unnest(range(0, len(parts) + 1))::INT AS level FROM bought
), sales AS (
  SELECT month, level, array_to_string(parts[1:level], '.') AS category_path, count(*) AS purchases,
         sum(price)::DOUBLE AS revenue, count(DISTINCT user_id) AS buyers
  FROM spread GROUP BY ALL
)
SELECT s.*, CASE WHEN a.revenue = 0 THEN 0 ELSE s.revenue / a.revenue END AS revenue_share
FROM sales s JOIN sales a ON a.month = s.month AND a.level = 0
