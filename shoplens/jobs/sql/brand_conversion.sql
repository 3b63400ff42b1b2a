-- Views, carts, purchases and conversion per known brand.
SELECT brand, views, carts, purchases,
       CASE WHEN views > 0 THEN purchases::DOUBLE / views ELSE 0.0 END AS conversion_rate
FROM (
  SELECT brand,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
  FROM shop_events
  WHERE brand <> 'unknown'
  GROUP BY brand
)
