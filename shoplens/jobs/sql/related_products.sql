-- Products that share more sessions than by chance, by log-likelihood ratio.
WITH held AS (
  SELECT DISTINCT user_session, product_id FROM shop_events WHERE user_session IS NOT NULL
), sizes AS (
  SELECT product_id, count(*)::DOUBLE AS n FROM held GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS c
  FROM held a JOIN held b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY 1, 2
), cells AS (
  SELECT pairs.*, p.n AS p, q.n AS q, (SELECT count(DISTINCT user_session)::DOUBLE FROM held) AS n
  FROM pairs JOIN sizes p ON p.product_id = pairs.product_id JOIN sizes q ON q.product_id = pairs.related_product_id
), scored AS (
  SELECT product_id, related_product_id, c AS common_sessions,
         2 * (c * ln(c / (p * q / n))
              + CASE WHEN p > c THEN (p - c) * ln((p - c) / (p * (n - q) / n)) ELSE 0 END
              + CASE WHEN q > c THEN (q - c) * ln((q - c) / ((n - p) * q / n)) ELSE 0 END
              + CASE WHEN n - p - q + c > 0 THEN (n - p - q + c) * ln((n - p - q + c) / ((n - p) * (n - q) / n)) ELSE 0 END) AS score
  FROM cells WHERE c * n > p * q
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY score DESC, related_product_id))::INT AS rank,
       related_product_id, common_sessions, score
FROM scored
QUALIFY rank <= 10
