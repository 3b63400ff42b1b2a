-- The ten most viewed products since the cutoff, ties by product id.
SELECT row_number() OVER (ORDER BY view_count DESC, product_id)::INTEGER AS rank, product_id, view_count
FROM (SELECT product_id, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count
      FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00' GROUP BY product_id)
ORDER BY rank
LIMIT 10
