SELECT * FROM (
SELECT 'dim_customers' AS table_name, 'not_null:age' AS rule, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:age_group' AS rule, CAST(count(*) FILTER (WHERE age_group IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:gender' AS rule, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:subscription_status' AS rule, CAST(count(*) FILTER (WHERE subscription_status IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:item_name' AS rule, CAST(count(*) FILTER (WHERE item_name IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:category' AS rule, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_locations' AS table_name, 'not_null:location_name' AS rule, CAST(count(*) FILTER (WHERE location_name IS NULL) AS BIGINT) AS violations FROM dim_locations
UNION ALL
SELECT 'dim_shipping' AS table_name, 'not_null:shipping_type' AS rule, CAST(count(*) FILTER (WHERE shipping_type IS NULL) AS BIGINT) AS violations FROM dim_shipping
UNION ALL
SELECT 'dim_payment' AS table_name, 'not_null:payment_method' AS rule, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS violations FROM dim_payment
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:size' AS rule, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:color' AS rule, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:season' AS rule, CAST(count(*) FILTER (WHERE season IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:review_rating' AS rule, CAST(count(*) FILTER (WHERE review_rating IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:review_rating_imputed' AS rule, CAST(count(*) FILTER (WHERE review_rating_imputed IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:discount_applied' AS rule, CAST(count(*) FILTER (WHERE discount_applied IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:purchase_amount' AS rule, CAST(count(*) FILTER (WHERE purchase_amount IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:previous_purchases' AS rule, CAST(count(*) FILTER (WHERE previous_purchases IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:purchase_frequency_days' AS rule, CAST(count(*) FILTER (WHERE purchase_frequency_days IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:estimated_clv' AS rule, CAST(count(*) FILTER (WHERE estimated_clv IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:estimated_annual_spend' AS rule, CAST(count(*) FILTER (WHERE estimated_annual_spend IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:sentiment_class' AS rule, CAST(count(*) FILTER (WHERE sentiment_class IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'not_null:loyalty_segment' AS rule, CAST(count(*) FILTER (WHERE loyalty_segment IS NULL) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'dim_customers', 'primary_key:customer_id', CAST((SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS BIGINT)
UNION ALL
SELECT 'dim_products', 'primary_key:product_id', CAST((SELECT count(*) FROM dim_products WHERE product_id IS NULL) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id)) AS BIGINT)
UNION ALL
SELECT 'dim_locations', 'primary_key:location_id', CAST((SELECT count(*) FROM dim_locations WHERE location_id IS NULL) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_locations WHERE location_id IS NOT NULL GROUP BY location_id)) AS BIGINT)
UNION ALL
SELECT 'dim_shipping', 'primary_key:shipping_id', CAST((SELECT count(*) FROM dim_shipping WHERE shipping_id IS NULL) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_shipping WHERE shipping_id IS NOT NULL GROUP BY shipping_id)) AS BIGINT)
UNION ALL
SELECT 'dim_payment', 'primary_key:payment_id', CAST((SELECT count(*) FROM dim_payment WHERE payment_id IS NULL) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_payment WHERE payment_id IS NOT NULL GROUP BY payment_id)) AS BIGINT)
UNION ALL
SELECT 'fact_purchases', 'primary_key:purchase_id', CAST((SELECT count(*) FROM fact_purchases WHERE purchase_id IS NULL) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM fact_purchases WHERE purchase_id IS NOT NULL GROUP BY purchase_id)) AS BIGINT)
UNION ALL
SELECT 'dim_locations', 'unique:location_name', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_locations WHERE location_name IS NOT NULL GROUP BY location_name)) AS BIGINT)
UNION ALL
SELECT 'dim_shipping', 'unique:shipping_type', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_shipping WHERE shipping_type IS NOT NULL GROUP BY shipping_type)) AS BIGINT)
UNION ALL
SELECT 'dim_payment', 'unique:payment_method', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_payment WHERE payment_method IS NOT NULL GROUP BY payment_method)) AS BIGINT)
UNION ALL
SELECT 'dim_customers', 'max_length:age_group', CAST(count(*) FILTER (WHERE length(age_group) > 50) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'max_length:gender', CAST(count(*) FILTER (WHERE length(gender) > 20) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_products', 'max_length:item_name', CAST(count(*) FILTER (WHERE length(item_name) > 100) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_products', 'max_length:category', CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'dim_locations', 'max_length:location_name', CAST(count(*) FILTER (WHERE length(location_name) > 100) AS BIGINT) FROM dim_locations
UNION ALL
SELECT 'dim_shipping', 'max_length:shipping_type', CAST(count(*) FILTER (WHERE length(shipping_type) > 100) AS BIGINT) FROM dim_shipping
UNION ALL
SELECT 'dim_payment', 'max_length:payment_method', CAST(count(*) FILTER (WHERE length(payment_method) > 100) AS BIGINT) FROM dim_payment
UNION ALL
SELECT 'fact_purchases', 'max_length:size', CAST(count(*) FILTER (WHERE length(size) > 10) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'max_length:color', CAST(count(*) FILTER (WHERE length(color) > 50) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'max_length:season', CAST(count(*) FILTER (WHERE length(season) > 20) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'max_length:sentiment_class', CAST(count(*) FILTER (WHERE length(sentiment_class) > 20) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'max_length:loyalty_segment', CAST(count(*) FILTER (WHERE length(loyalty_segment) > 50) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'dim_customers', 'check:age_range', CAST(count(*) FILTER (WHERE NOT (age BETWEEN 18 AND 120)) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'check:gender_values', CAST(count(*) FILTER (WHERE NOT (gender IN ('Male', 'Female', 'Non-Binary', 'Other'))) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'fact_purchases', 'check:season_values', CAST(count(*) FILTER (WHERE NOT (season IN ('Spring', 'Summer', 'Fall', 'Winter'))) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:rating_range', CAST(count(*) FILTER (WHERE NOT (review_rating BETWEEN 1 AND 5)) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:amount_positive', CAST(count(*) FILTER (WHERE NOT (purchase_amount > 0)) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:previous_nonnegative', CAST(count(*) FILTER (WHERE NOT (previous_purchases >= 0)) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:frequency_positive', CAST(count(*) FILTER (WHERE NOT (purchase_frequency_days > 0)) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:clv_nonnegative', CAST(count(*) FILTER (WHERE NOT (estimated_clv >= 0)) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:annual_spend_nonnegative', CAST(count(*) FILTER (WHERE NOT (estimated_annual_spend >= 0)) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:sentiment_values', CAST(count(*) FILTER (WHERE NOT (sentiment_class IN ('Detractor', 'Passive', 'Promoter'))) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'check:loyalty_values', CAST(count(*) FILTER (WHERE NOT (loyalty_segment IN ('New', 'Regular', 'Loyal', 'Brand Advocate'))) AS BIGINT) FROM fact_purchases
UNION ALL
SELECT 'fact_purchases', 'foreign_key:customer_id', CAST(count(*) AS BIGINT) FROM fact_purchases f WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT 'fact_purchases', 'foreign_key:product_id', CAST(count(*) AS BIGINT) FROM fact_purchases f WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
UNION ALL
SELECT 'fact_purchases', 'foreign_key:location_id', CAST(count(*) AS BIGINT) FROM fact_purchases f WHERE f.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_locations d WHERE d.location_id = f.location_id)
UNION ALL
SELECT 'fact_purchases', 'foreign_key:shipping_id', CAST(count(*) AS BIGINT) FROM fact_purchases f WHERE f.shipping_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_shipping d WHERE d.shipping_id = f.shipping_id)
UNION ALL
SELECT 'fact_purchases', 'foreign_key:payment_id', CAST(count(*) AS BIGINT) FROM fact_purchases f WHERE f.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_payment d WHERE d.payment_id = f.payment_id)
) WHERE violations > 0
