-- The first page (10,000) of distinct active user ids in ascending order.
SELECT position, user_id FROM (
  SELECT row_number() OVER (ORDER BY user_id)::BIGINT AS position, user_id
  FROM (SELECT DISTINCT user_id FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00')
)
WHERE position BETWEEN 1 AND 10000
ORDER BY position
