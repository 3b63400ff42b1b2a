-- One-row summary of the labelling.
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
SELECT (SELECT min(event_time) FROM shop_events WHERE event_type = 'purchase') AS first_purchase,
       (SELECT max(event_time) FROM shop_events WHERE event_type = 'purchase') AS last_purchase,
       (SELECT min(anchor) FROM w) AS first_anchor, (SELECT max(anchor) FROM w) AS last_anchor,
       (SELECT count(*) FILTER (WHERE valid) FROM w)::BIGINT AS valid_users, (SELECT count(*) FROM w)::BIGINT AS total_users,
       (SELECT count(*) FILTER (WHERE label = 1) FROM l)::BIGINT AS positives,
       (SELECT count(*) FILTER (WHERE label = 0) FROM l)::BIGINT AS negatives
