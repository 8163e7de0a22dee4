SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS nulls FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'age_group' AS column_name, CAST(count(*) FILTER (WHERE age_group IS NULL) AS BIGINT) AS nulls FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS nulls FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'subscription_status' AS column_name, CAST(count(*) FILTER (WHERE subscription_status IS NULL) AS BIGINT) AS nulls FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'item_name' AS column_name, CAST(count(*) FILTER (WHERE item_name IS NULL) AS BIGINT) AS nulls FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS nulls FROM dim_products
UNION ALL
SELECT 'dim_locations' AS table_name, 'location_id' AS column_name, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS nulls FROM dim_locations
UNION ALL
SELECT 'dim_locations' AS table_name, 'location_name' AS column_name, CAST(count(*) FILTER (WHERE location_name IS NULL) AS BIGINT) AS nulls FROM dim_locations
UNION ALL
SELECT 'dim_shipping' AS table_name, 'shipping_id' AS column_name, CAST(count(*) FILTER (WHERE shipping_id IS NULL) AS BIGINT) AS nulls FROM dim_shipping
UNION ALL
SELECT 'dim_shipping' AS table_name, 'shipping_type' AS column_name, CAST(count(*) FILTER (WHERE shipping_type IS NULL) AS BIGINT) AS nulls FROM dim_shipping
UNION ALL
SELECT 'dim_payment' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS nulls FROM dim_payment
UNION ALL
SELECT 'dim_payment' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS nulls FROM dim_payment
UNION ALL
SELECT 'fact_purchases' AS table_name, 'purchase_id' AS column_name, CAST(count(*) FILTER (WHERE purchase_id IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'season' AS column_name, CAST(count(*) FILTER (WHERE season IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'review_rating' AS column_name, CAST(count(*) FILTER (WHERE review_rating IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'review_rating_imputed' AS column_name, CAST(count(*) FILTER (WHERE review_rating_imputed IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'discount_applied' AS column_name, CAST(count(*) FILTER (WHERE discount_applied IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'purchase_amount' AS column_name, CAST(count(*) FILTER (WHERE purchase_amount IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'previous_purchases' AS column_name, CAST(count(*) FILTER (WHERE previous_purchases IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'purchase_frequency_days' AS column_name, CAST(count(*) FILTER (WHERE purchase_frequency_days IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'estimated_clv' AS column_name, CAST(count(*) FILTER (WHERE estimated_clv IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'estimated_annual_spend' AS column_name, CAST(count(*) FILTER (WHERE estimated_annual_spend IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'sentiment_class' AS column_name, CAST(count(*) FILTER (WHERE sentiment_class IS NULL) AS BIGINT) AS nulls FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'loyalty_segment' AS column_name, CAST(count(*) FILTER (WHERE loyalty_segment IS NULL) AS BIGINT) AS nulls FROM fact_purchases
