-- Stored users and total spending per RFM segment and activity status.
SELECT coalesce(struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'segment'), 'Unknown') AS rfm_segment,
       struct_extract(rfm_metrics, 'activity_status') AS activity_status,
       count(*)::BIGINT AS users,
       coalesce(sum(CAST(struct_extract(basic_metrics, 'total_spent') AS DECIMAL(24, 6)))::DOUBLE, 0.0) AS total_spent
FROM user_features_prior
GROUP BY 1, 2
