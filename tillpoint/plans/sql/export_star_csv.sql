SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_products
UNION ALL
SELECT 'dim_locations' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_locations
UNION ALL
SELECT 'dim_shipping' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_shipping
UNION ALL
SELECT 'dim_payment' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_payment
UNION ALL
SELECT 'fact_purchases' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM fact_purchases
