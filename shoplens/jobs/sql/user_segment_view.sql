-- Activity status, total spent and RFM segment ('Unknown' when missing) per stored user.
SELECT user_id,
       struct_extract(rfm_metrics, 'activity_status') AS activity_status,
       struct_extract(basic_metrics, 'total_spent') AS total_spent,
       coalesce(struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'segment'), 'Unknown') AS rfm_segment
FROM user_features_prior
