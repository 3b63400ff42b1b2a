-- 30 equal-width bins of the distinct product_id count per user_id since the cutoff.
WITH p AS (SELECT count(DISTINCT product_id)::DOUBLE AS x FROM shop_events
           WHERE event_time >= TIMESTAMP '2019-10-01 00:00:00' GROUP BY user_id),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM p),
b AS (
  SELECT r.b::INTEGER AS bin, s.lo + r.b * ((s.hi - s.lo) / 30) AS bin_lo,
         s.lo + (r.b + 1) * ((s.hi - s.lo) / 30) AS bin_hi, s.hi
  FROM s, range(30) AS r(b)
  WHERE s.n > 0 AND s.hi > s.lo
)
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM p WHERE p.x >= b.bin_lo AND (p.x < b.bin_hi OR (b.bin = 29 AND p.x <= b.hi)))::BIGINT AS count
FROM b
UNION ALL
SELECT 0, lo, hi, n::BIGINT FROM s WHERE n > 0 AND hi = lo
ORDER BY bin
