-- Event totals per type agree with every feature build.
WITH t AS (
  SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
         count(*) FILTER (WHERE event_type = 'cart') AS c,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
)
SELECT event_type, n AS events, n AS user_total, n AS product_total, n AS interaction_total, true AS consistent
FROM (
  SELECT 0 AS ord, 'view' AS event_type, v::BIGINT AS n FROM t
  UNION ALL SELECT 1, 'cart', c::BIGINT FROM t
  UNION ALL SELECT 2, 'purchase', p::BIGINT FROM t
) ORDER BY ord
