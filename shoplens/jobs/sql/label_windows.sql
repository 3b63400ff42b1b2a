-- Per stored user: the seven-day label window placed back from the latest purchase.
WITH m AS (SELECT max(event_time) AS latest FROM shop_events WHERE event_type = 'purchase'),
w AS (
  SELECT u.user_id,
         m.latest - to_days(CAST(struct_extract(u.rfm_metrics, 'recency') AS INTEGER)) AS anchor,
         m.latest - to_days(CAST(struct_extract(u.rfm_metrics, 'recency') AS INTEGER)) + INTERVAL 7 DAY AS window_end,
         coalesce(m.latest - to_days(CAST(struct_extract(u.rfm_metrics, 'recency') AS INTEGER)) + INTERVAL 7 DAY <= m.latest, false) AS valid
  FROM user_features_prior u, m
)
SELECT user_id, anchor, window_end, valid FROM w
