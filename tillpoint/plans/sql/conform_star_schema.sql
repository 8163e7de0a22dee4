SELECT 'dim_customers' AS table_name, 'age_group' AS column_name, 50 AS max_length, CAST(max(length(age_group)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(age_group) > 50) AS BIGINT) AS too_long FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'gender' AS column_name, 20 AS max_length, CAST(max(length(gender)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(gender) > 20) AS BIGINT) AS too_long FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'item_name' AS column_name, 100 AS max_length, CAST(max(length(item_name)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(item_name) > 100) AS BIGINT) AS too_long FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'category' AS column_name, 100 AS max_length, CAST(max(length(category)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) AS too_long FROM dim_products
UNION ALL
SELECT 'dim_locations' AS table_name, 'location_name' AS column_name, 100 AS max_length, CAST(max(length(location_name)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(location_name) > 100) AS BIGINT) AS too_long FROM dim_locations
UNION ALL
SELECT 'dim_shipping' AS table_name, 'shipping_type' AS column_name, 100 AS max_length, CAST(max(length(shipping_type)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(shipping_type) > 100) AS BIGINT) AS too_long FROM dim_shipping
UNION ALL
SELECT 'dim_payment' AS table_name, 'payment_method' AS column_name, 100 AS max_length, CAST(max(length(payment_method)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(payment_method) > 100) AS BIGINT) AS too_long FROM dim_payment
UNION ALL
SELECT 'fact_purchases' AS table_name, 'size' AS column_name, 10 AS max_length, CAST(max(length(size)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(size) > 10) AS BIGINT) AS too_long FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'color' AS column_name, 50 AS max_length, CAST(max(length(color)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(color) > 50) AS BIGINT) AS too_long FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'season' AS column_name, 20 AS max_length, CAST(max(length(season)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(season) > 20) AS BIGINT) AS too_long FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'sentiment_class' AS column_name, 20 AS max_length, CAST(max(length(sentiment_class)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(sentiment_class) > 20) AS BIGINT) AS too_long FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'loyalty_segment' AS column_name, 50 AS max_length, CAST(max(length(loyalty_segment)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(loyalty_segment) > 50) AS BIGINT) AS too_long FROM fact_purchases
