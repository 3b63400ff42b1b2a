-- Event counts per user and UTC hour since the cutoff.
SELECT user_id, hour(event_time)::INTEGER AS hour_of_day, count(*)::BIGINT AS event_count
FROM shop_events
WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00'
GROUP BY 1, 2
