-- The eleven stored model features and the label per stored user.
WITH m AS (SELECT max(event_time) AS latest FROM shop_events WHERE event_type = 'purchase'),
w AS (
  SELECT u.user_id,
         m.latest - to_days(CAST(struct_extract(u.rfm_metrics, 'recency') AS INTEGER)) AS anchor,
         m.latest - to_days(CAST(struct_extract(u.rfm_metrics, 'recency') AS INTEGER)) + INTERVAL 7 DAY AS window_end,
         coalesce(m.latest - to_days(CAST(struct_extract(u.rfm_metrics, 'recency') AS INTEGER)) + INTERVAL 7 DAY <= m.latest, false) AS valid
  FROM user_features_prior u, m
),
l AS (
  SELECT w.user_id, (CASE WHEN w.valid AND EXISTS (
           SELECT 1 FROM shop_events e WHERE e.event_type = 'purchase' AND e.user_id = w.user_id
             AND e.event_time > w.anchor AND e.event_time <= w.window_end) THEN 1 ELSE 0 END)::INTEGER AS label
  FROM w
)
SELECT u.user_id,
       struct_extract(u.basic_metrics, 'total_events') AS total_events,
       struct_extract(u.basic_metrics, 'view_count') AS view_count,
       struct_extract(u.basic_metrics, 'cart_count') AS cart_count,
       struct_extract(u.basic_metrics, 'purchase_count') AS purchase_count,
       struct_extract(u.basic_metrics, 'total_spent') AS total_spent,
       struct_extract(u.basic_metrics, 'unique_products_interacted') AS unique_products_interacted,
       struct_extract(u.conversion_metrics, 'cart_conversion_rate') AS cart_conversion_rate,
       struct_extract(u.conversion_metrics, 'purchase_conversion_rate') AS purchase_conversion_rate,
       struct_extract(u.rfm_metrics, 'recency') AS recency,
       struct_extract(u.rfm_metrics, 'frequency') AS frequency,
       struct_extract(u.rfm_metrics, 'monetary') AS monetary,
       l.label
FROM user_features_prior u JOIN l USING (user_id)
