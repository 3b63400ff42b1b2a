-- The twenty known categories with the most events of any type.
SELECT row_number() OVER (ORDER BY transaction_count DESC, category_code)::INTEGER AS rank,
       category_code, transaction_count
FROM (SELECT category_code, count(*)::BIGINT AS transaction_count FROM shop_events
      WHERE category_code <> 'unknown' GROUP BY category_code)
ORDER BY rank
LIMIT 20
