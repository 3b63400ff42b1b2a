-- Twenty equal-width bins over the prices strictly between 0 and 1000.
WITH p AS (SELECT price AS x FROM shop_events WHERE price > 0 AND price < 1000),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM p),
b AS (
  SELECT r.b::INTEGER AS bin, s.lo + r.b * ((s.hi - s.lo) / 20) AS bin_lo,
         s.lo + (r.b + 1) * ((s.hi - s.lo) / 20) AS bin_hi, s.hi
  FROM s, range(20) AS r(b)
  WHERE s.n > 0 AND s.hi > s.lo
)
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM p WHERE p.x >= b.bin_lo AND (p.x < b.bin_hi OR (b.bin = 19 AND p.x <= b.hi)))::BIGINT AS count
FROM b
UNION ALL
SELECT 0, lo, hi, n::BIGINT FROM s WHERE n > 0 AND hi = lo
ORDER BY bin
