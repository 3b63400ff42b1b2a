-- Events per arrival lag; bucket 0 arrived before they happened, bucket 9 has no arrival time.
WITH bounds AS (
  SELECT * FROM (VALUES (0, NULL, 0), (1, 0, 60), (2, 60, 600), (3, 600, 3600), (4, 3600, 21600), (5, 21600, 86400),
    (6, 86400, 172800), (7, 172800, 259200), (8, 259200, NULL), (9, NULL, NULL)) AS b(bucket, from_seconds, below_seconds)
), lags AS (
  SELECT epoch_us(arrived_at) - epoch_us(event_time) AS lag FROM event_arrivals
), counted AS (
  SELECT bucket::INT AS bucket, from_seconds::BIGINT AS from_seconds, below_seconds::BIGINT AS below_seconds,
         (SELECT count(*) FROM lags
          WHERE CASE WHEN bucket = 9 THEN lag IS NULL
                ELSE lag >= coalesce(from_seconds, -1e12) * 1e6 AND lag < coalesce(below_seconds, 1e12) * 1e6 END) AS events
  FROM bounds
)
SELECT *, CASE WHEN bucket < 9 THEN sum(events) OVER (ORDER BY bucket) / nullif((SELECT sum(events) FROM counted WHERE bucket < 9), 0) END AS within_share
FROM counted
