-- Gaussian kernel density of the distinct product_id count per user_id, 200-point grid.
WITH p AS (SELECT count(DISTINCT product_id)::DOUBLE AS x FROM shop_events
           WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00' GROUP BY user_id),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM p),
g AS (
  SELECT r.j::INTEGER AS point, s.lo + r.j * ((s.hi - s.lo) / 199) AS gx,
         s.sd * pow(s.n::DOUBLE, -0.2) AS h, s.n
  FROM s, range(200) AS r(j)
  WHERE s.n >= 2 AND s.sd > 0
)
SELECT g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - p.x) / g.h) * ((g.gx - p.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, p
GROUP BY g.point, g.gx, g.h, g.n
ORDER BY g.point
