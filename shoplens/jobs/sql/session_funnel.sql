-- Sessions (non-NULL user_session) with a view, a cart and a purchase, and their shares.
WITH t AS (
  SELECT count(DISTINCT user_session) AS n,
         count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS v,
         count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS c,
         count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events WHERE user_session IS NOT NULL
)
SELECT stage, sessions, CASE WHEN n > 0 THEN sessions::DOUBLE / n ELSE 0.0 END AS share FROM (
  SELECT 0 AS ord, 'View' AS stage, v::BIGINT AS sessions, n FROM t
  UNION ALL SELECT 1, 'Cart', c::BIGINT, n FROM t
  UNION ALL SELECT 2, 'Purchase', p::BIGINT, n FROM t
) ORDER BY ord
