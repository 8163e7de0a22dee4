SELECT 'customer_id' AS column_name, CAST(f.customer_id AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_purchases f WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id) GROUP BY f.customer_id
UNION ALL
SELECT 'product_id' AS column_name, CAST(f.product_id AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_purchases f WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id) GROUP BY f.product_id
UNION ALL
SELECT 'location_id' AS column_name, CAST(f.location_id AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_purchases f WHERE f.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_locations d WHERE d.location_id = f.location_id) GROUP BY f.location_id
UNION ALL
SELECT 'shipping_id' AS column_name, CAST(f.shipping_id AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_purchases f WHERE f.shipping_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_shipping d WHERE d.shipping_id = f.shipping_id) GROUP BY f.shipping_id
UNION ALL
SELECT 'payment_id' AS column_name, CAST(f.payment_id AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_purchases f WHERE f.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_payment d WHERE d.payment_id = f.payment_id) GROUP BY f.payment_id
