-- The fifteen known brands with the most purchases.
SELECT row_number() OVER (ORDER BY purchase_count DESC, brand)::INTEGER AS rank, brand, purchase_count
FROM (SELECT brand, count(*)::BIGINT AS purchase_count FROM shop_events
      WHERE event_type = 'purchase' AND brand <> 'unknown' GROUP BY brand)
ORDER BY rank
LIMIT 15
