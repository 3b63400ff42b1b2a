-- Labels, with a seeded tenth (smallest MD5 hash of '42:' || id) set to 1 when one class occurs.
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
r AS (SELECT user_id, label, row_number() OVER (ORDER BY (('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT), user_id) AS pos FROM l),
k AS (SELECT count(*) AS n, count(DISTINCT label) AS classes FROM l)
SELECT user_id, (CASE WHEN k.classes = 1 AND r.pos <= floor(0.1 * k.n) THEN 1 ELSE label END)::INTEGER AS label
FROM r, k
