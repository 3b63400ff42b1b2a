-- Views, purchases and conversion per known category with more than 1000 views.
SELECT category_code, views, purchases, purchases::DOUBLE / views AS conversion_rate
FROM (
  SELECT category_code,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
  FROM shop_events
  WHERE category_code <> 'unknown'
  GROUP BY category_code
)
WHERE views > 1000
