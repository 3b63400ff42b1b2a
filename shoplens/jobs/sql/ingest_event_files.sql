-- Raw CSV rows parsed into typed events; the valid rows.
WITH parsed AS (
  SELECT file_name, line_no,
         CASE
           WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
             THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
             THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
                  - (CASE WHEN substr(event_time, 20, 1) = '+' THEN 1 ELSE -1 END)
                    * (to_hours(CAST(substr(event_time, 21, 2) AS INTEGER)) + to_minutes(CAST(substr(event_time, 24, 2) AS INTEGER)))
         END AS event_time,
         event_type,
         CASE WHEN regexp_full_match(product_id, '[+-]?\d+(\.0*)?')
              THEN TRY_CAST(regexp_extract(product_id, '^([+-]?\d+)', 1) AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(category_id, '[+-]?\d+(\.0*)?')
              THEN TRY_CAST(regexp_extract(category_id, '^([+-]?\d+)', 1) AS BIGINT) END AS category_id,
         category_code, brand,
         CASE WHEN regexp_full_match(price, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(price AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(user_id, '[+-]?\d+(\.0*)?')
              THEN TRY_CAST(regexp_extract(user_id, '^([+-]?\d+)', 1) AS BIGINT) END AS user_id,
         user_session
  FROM event_csv_rows
),
checked AS (
  SELECT *, CASE WHEN event_time IS NULL THEN 'event_time' WHEN event_type IS NULL THEN 'event_type'
                 WHEN product_id IS NULL THEN 'product_id' WHEN user_id IS NULL THEN 'user_id' END AS reason
  FROM parsed
)
SELECT file_name, line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM checked WHERE reason IS NULL
