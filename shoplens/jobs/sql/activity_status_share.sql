-- Users and percent (one decimal, halves to even) per non-NULL activity status.
WITH s AS (SELECT struct_extract(rfm_metrics, 'activity_status') AS activity_status FROM user_features_prior),
c AS (SELECT activity_status, count(*)::BIGINT AS users FROM s WHERE activity_status IS NOT NULL GROUP BY 1)
SELECT activity_status, users, round_even(users::DOUBLE / (SELECT sum(users) FROM c) * 100 * 10, 0) / 10 AS pct
FROM c
ORDER BY users DESC, activity_status
