SELECT 'subscription_status' AS column_name, subscription_status AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE subscription_status IS NULL OR subscription_status NOT IN ('Yes', 'No') GROUP BY subscription_status
UNION ALL
SELECT 'discount_applied' AS column_name, discount_applied AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE discount_applied IS NULL OR discount_applied NOT IN ('Yes', 'No') GROUP BY discount_applied
UNION ALL
SELECT 'promo_code_used' AS column_name, promo_code_used AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE promo_code_used IS NULL OR promo_code_used NOT IN ('Yes', 'No') GROUP BY promo_code_used
