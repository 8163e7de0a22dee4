SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT customer_id, count(*) AS n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT product_id, count(*) AS n FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL
SELECT 'dim_locations' AS table_name, 'location_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT location_id, count(*) AS n FROM dim_locations WHERE location_id IS NOT NULL GROUP BY location_id)
UNION ALL
SELECT 'dim_shipping' AS table_name, 'shipping_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT shipping_id, count(*) AS n FROM dim_shipping WHERE shipping_id IS NOT NULL GROUP BY shipping_id)
UNION ALL
SELECT 'dim_payment' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT payment_id, count(*) AS n FROM dim_payment WHERE payment_id IS NOT NULL GROUP BY payment_id)
UNION ALL
SELECT 'fact_purchases' AS table_name, 'purchase_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT purchase_id, count(*) AS n FROM fact_purchases WHERE purchase_id IS NOT NULL GROUP BY purchase_id)
UNION ALL
SELECT 'dim_locations' AS table_name, 'location_name' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT location_name, count(*) AS n FROM dim_locations WHERE location_name IS NOT NULL GROUP BY location_name)
UNION ALL
SELECT 'dim_shipping' AS table_name, 'shipping_type' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT shipping_type, count(*) AS n FROM dim_shipping WHERE shipping_type IS NOT NULL GROUP BY shipping_type)
UNION ALL
SELECT 'dim_payment' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows FROM (SELECT payment_method, count(*) AS n FROM dim_payment WHERE payment_method IS NOT NULL GROUP BY payment_method)
