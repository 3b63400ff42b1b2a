-- Percent of each user's events per daypart since the cutoff.
WITH c AS (
  SELECT user_id, count(*) AS total,
         count(*) FILTER (WHERE hour(event_time) BETWEEN 5 AND 11) AS morning,
         count(*) FILTER (WHERE hour(event_time) BETWEEN 12 AND 16) AS afternoon,
         count(*) FILTER (WHERE hour(event_time) BETWEEN 17 AND 21) AS evening,
         count(*) FILTER (WHERE hour(event_time) >= 22 OR hour(event_time) <= 4) AS night
  FROM shop_events
  WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
  GROUP BY user_id
)
SELECT user_id,
       round_even(morning::DOUBLE / total * 100 * 100, 0) / 100 AS morning,
       round_even(afternoon::DOUBLE / total * 100 * 100, 0) / 100 AS afternoon,
       round_even(evening::DOUBLE / total * 100 * 100, 0) / 100 AS evening,
       round_even(night::DOUBLE / total * 100 * 100, 0) / 100 AS night
FROM c
