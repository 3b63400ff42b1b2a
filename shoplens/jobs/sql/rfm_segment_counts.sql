-- Stored users per RFM segment, largest first.
SELECT coalesce(struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'segment'), 'Unknown') AS segment,
       count(*)::BIGINT AS users
FROM user_features_prior
GROUP BY 1
ORDER BY users DESC, segment
