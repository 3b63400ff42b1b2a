-- Users active in [2019-10-01, 2019-11-23], labelled by a purchase in the following seven days.
SELECT u.user_id, (CASE WHEN EXISTS (
         SELECT 1 FROM shop_events e WHERE e.user_id = u.user_id AND e.event_type = 'purchase'
           AND e.event_time > TIMESTAMP '2019-11-23 00:00:00'
           AND e.event_time <= TIMESTAMP '2019-11-30 00:00:00') THEN 1 ELSE 0 END)::INTEGER AS label
FROM (SELECT DISTINCT user_id FROM shop_events
      WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00' AND event_time <= TIMESTAMP '2019-11-23 00:00:00') u
