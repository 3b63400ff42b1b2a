-- Percent share of each category in the user's weighted engagement (1, 3, 5).
WITH s AS (
  SELECT user_id, coalesce(CAST(category_id AS VARCHAR), 'unknown') AS category_key,
         sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END) AS score
  FROM shop_events
  WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
  GROUP BY 1, 2
),
t AS (SELECT *, sum(score) OVER (PARTITION BY user_id) AS total FROM s)
SELECT user_id, category_key,
       CASE WHEN total > 0 THEN round_even(score::DOUBLE / total * 100 * 100, 0) / 100 ELSE 0.0 END AS preference_pct
FROM t
