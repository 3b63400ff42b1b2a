-- Distinct users per funnel stage, counted independently.
WITH t AS (
  SELECT count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS v,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS c,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events
)
SELECT stage, users FROM (
  SELECT 0 AS ord, 'View' AS stage, v::BIGINT AS users FROM t
  UNION ALL SELECT 1, 'Cart', c::BIGINT FROM t
  UNION ALL SELECT 2, 'Purchase', p::BIGINT FROM t
) ORDER BY ord
