WITH dated AS (
  SELECT customer_id, CAST(split_part(source_file, '/', 2) AS DATE) AS valid_from, subscription_status = 'Yes' AS subscription_status,
         row_number() OVER (PARTITION BY customer_id, split_part(source_file, '/', 2) ORDER BY source_file DESC, line_number DESC) AS rn
  FROM purchase_records WHERE subscription_status IN ('Yes', 'No')
),
starts AS (
  SELECT customer_id, valid_from, subscription_status FROM dated WHERE rn = 1
  QUALIFY lag(subscription_status) OVER (PARTITION BY customer_id ORDER BY valid_from) IS DISTINCT FROM subscription_status
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, subscription_status
FROM starts
