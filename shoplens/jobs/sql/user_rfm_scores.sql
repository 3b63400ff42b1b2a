-- Per-user recency, frequency, monetary, 1-5 scores, segment and activity status.
WITH base AS (
  SELECT user_id,
         floor((epoch_us(TIMESTAMP '2019-11-30 00:00:00') - epoch_us(max(event_time))) / 86400000000.0)::BIGINT AS recency,
         count(DISTINCT CAST(event_time AS DATE)) FILTER (WHERE event_type = 'purchase')::BIGINT AS frequency,
         coalesce(sum(price::DECIMAL(24, 6)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS monetary
  FROM shop_events
  WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
  GROUP BY user_id
),
scored AS (
  SELECT *,
    (CASE WHEN recency <= 7 THEN 5 WHEN recency <= 14 THEN 4 WHEN recency <= 30 THEN 3 WHEN recency <= 90 THEN 2 ELSE 1 END)::INTEGER AS r_score,
    (CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 5 THEN 4 WHEN frequency >= 3 THEN 3 WHEN frequency >= 1 THEN 2 ELSE 1 END)::INTEGER AS f_score,
    (CASE WHEN monetary >= 1000 THEN 5 WHEN monetary >= 500 THEN 4 WHEN monetary >= 250 THEN 3 WHEN monetary >= 100 THEN 2 ELSE 1 END)::INTEGER AS m_score
  FROM base
)
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score,
       (100 * r_score + 10 * f_score + m_score)::INTEGER AS combined,
       CASE
         WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
         WHEN r_score >= 4 THEN 'Recent Customers'
         WHEN r_score >= 3 THEN 'Promising'
         WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
         WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 2 THEN 'Needs Attention'
         WHEN r_score = 1 AND f_score = 1 AND m_score <= 2 THEN 'Lost'
         ELSE 'Others'
       END AS segment,
       CASE WHEN recency <= 30 THEN 'active' ELSE 'lapsed' END AS activity_status
FROM scored
