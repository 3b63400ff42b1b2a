-- Users and exact purchase revenue per RFM segment since the cutoff.
WITH base AS (
  SELECT user_id,
         floor((epoch_us(TIMESTAMP '2019-11-30 00:00:00') - epoch_us(max(event_time))) / 86400000000.0)::BIGINT AS recency,
         count(DISTINCT CAST(event_time AS DATE)) FILTER (WHERE event_type = 'purchase')::BIGINT AS frequency,
         coalesce(sum(price::DECIMAL(24, 6)) FILTER (WHERE event_type = 'purchase'), 0) AS monetary
  FROM shop_events
  WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
  GROUP BY user_id
),
scored AS (
  SELECT *,
    CASE WHEN recency <= 7 THEN 5 WHEN recency <= 14 THEN 4 WHEN recency <= 30 THEN 3 WHEN recency <= 90 THEN 2 ELSE 1 END AS r,
    CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 5 THEN 4 WHEN frequency >= 3 THEN 3 WHEN frequency >= 1 THEN 2 ELSE 1 END AS f,
    CASE WHEN monetary >= 1000 THEN 5 WHEN monetary >= 500 THEN 4 WHEN monetary >= 250 THEN 3 WHEN monetary >= 100 THEN 2 ELSE 1 END AS m
  FROM base
),
seg AS (
  SELECT monetary, CASE
         WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
         WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
         WHEN r >= 4 THEN 'Recent Customers'
         WHEN r >= 3 THEN 'Promising'
         WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
         WHEN r <= 2 AND f >= 2 AND m >= 2 THEN 'Needs Attention'
         WHEN r = 1 AND f = 1 AND m <= 2 THEN 'Lost'
         ELSE 'Others' END AS segment
  FROM scored
)
SELECT segment, count(*)::BIGINT AS users, round(sum(monetary), 2)::DOUBLE AS revenue
FROM seg
GROUP BY segment
