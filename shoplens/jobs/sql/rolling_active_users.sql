-- Distinct users of each day and of the 7 and 30 days ending with it.
WITH days AS (
  SELECT unnest(range(min(event_time)::DATE, max(event_time)::DATE + 1, INTERVAL 1 DAY))::DATE AS event_date FROM shop_events
), seen AS (
  SELECT DISTINCT user_id, event_time::DATE AS day FROM shop_events
), counts AS (
  SELECT event_date,
         count(DISTINCT user_id) FILTER (WHERE day = event_date) AS daily_users,
         count(DISTINCT user_id) FILTER (WHERE day > event_date - 7) AS weekly_users,
         count(DISTINCT user_id) AS monthly_users
  FROM days LEFT JOIN seen ON day <= event_date AND day > event_date - 30
  GROUP BY 1
)
SELECT *, CASE WHEN monthly_users = 0 THEN 0 ELSE daily_users / monthly_users END AS stickiness FROM counts
