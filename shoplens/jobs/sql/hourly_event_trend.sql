-- Events per UTC hour of day, all 24 hours present.
SELECT h.hour::INTEGER AS hour, coalesce(c.events, 0)::BIGINT AS events
FROM range(24) AS h(hour)
LEFT JOIN (SELECT hour(event_time) AS hr, count(*) AS events FROM shop_events GROUP BY 1) AS c
  ON c.hr = h.hour
ORDER BY 1
