-- Users by the Monday of their first event, and those active in each week after it.
WITH first_seen AS (
  SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week FROM shop_events GROUP BY 1
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM first_seen GROUP BY 1
), active AS (
  SELECT f.cohort_week, (date_diff('day', f.cohort_week, date_trunc('week', e.event_time)::DATE) // 7)::INT AS weeks_after,
         count(DISTINCT e.user_id) AS active_users
  FROM shop_events e JOIN first_seen f USING (user_id) GROUP BY 1, 2
)
SELECT cohort_week, weeks_after, cohort_users, active_users, active_users / cohort_users AS retention
FROM active JOIN sizes USING (cohort_week)
