-- Balanced class weights n / (k * n_c) over the training split.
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
),
t AS (SELECT l.label FROM l WHERE (('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT) / 4294967296.0 >= 0.25),
c AS (SELECT label, count(*)::BIGINT AS rows FROM t GROUP BY label)
SELECT label::INTEGER AS label, rows,
       (SELECT sum(rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * rows) AS weight
FROM c ORDER BY label
