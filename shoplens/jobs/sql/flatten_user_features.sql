-- Stored nested user features as one column per leaf field.
SELECT user_id,
       struct_extract(basic_metrics, 'total_events') AS basic_metrics_total_events,
       struct_extract(basic_metrics, 'view_count') AS basic_metrics_view_count,
       struct_extract(basic_metrics, 'cart_count') AS basic_metrics_cart_count,
       struct_extract(basic_metrics, 'purchase_count') AS basic_metrics_purchase_count,
       struct_extract(basic_metrics, 'total_spent') AS basic_metrics_total_spent,
       struct_extract(basic_metrics, 'unique_products_interacted') AS basic_metrics_unique_products_interacted,
       struct_extract(basic_metrics, 'unique_products_purchased') AS basic_metrics_unique_products_purchased,
       struct_extract(conversion_metrics, 'cart_conversion_rate') AS conversion_metrics_cart_conversion_rate,
       struct_extract(conversion_metrics, 'purchase_conversion_rate') AS conversion_metrics_purchase_conversion_rate,
       struct_extract(rfm_metrics, 'recency') AS rfm_metrics_recency,
       struct_extract(rfm_metrics, 'frequency') AS rfm_metrics_frequency,
       struct_extract(rfm_metrics, 'monetary') AS rfm_metrics_monetary,
       struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'r_score') AS rfm_metrics_rfm_score_r_score,
       struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'f_score') AS rfm_metrics_rfm_score_f_score,
       struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'm_score') AS rfm_metrics_rfm_score_m_score,
       struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'combined') AS rfm_metrics_rfm_score_combined,
       struct_extract(struct_extract(rfm_metrics, 'rfm_score'), 'segment') AS rfm_metrics_rfm_score_segment,
       struct_extract(rfm_metrics, 'activity_status') AS rfm_metrics_activity_status,
       category_preferences,
       struct_extract(time_patterns, 'morning') AS time_patterns_morning,
       struct_extract(time_patterns, 'afternoon') AS time_patterns_afternoon,
       struct_extract(time_patterns, 'evening') AS time_patterns_evening,
       struct_extract(time_patterns, 'night') AS time_patterns_night,
       last_updated
FROM user_features_prior
