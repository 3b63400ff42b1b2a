-- Events per one-hour event-time window.
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS events
FROM shop_events
GROUP BY 1, 2
