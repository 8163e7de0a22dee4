WITH typed AS (
  SELECT source_file, CAST(line_number AS BIGINT) AS line_number, timezone('UTC', landed_at) AS landed_at,
         customer_id, age, CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE gender END AS gender, CASE WHEN item_purchased IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE item_purchased END AS item_purchased, CASE WHEN category IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE category END AS category,
         CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2)) AS purchase_amount,
         CASE WHEN location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE location END AS location, CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE size END AS size, CASE WHEN color IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE color END AS color, CASE WHEN season IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE season END AS season, review_rating,
         CASE WHEN subscription_status IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE subscription_status END AS subscription_status, CASE WHEN shipping_type IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE shipping_type END AS shipping_type, CASE WHEN discount_applied IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE discount_applied END AS discount_applied,
         CASE WHEN promo_code_used IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE promo_code_used END AS promo_code_used, previous_purchases, CASE WHEN payment_method IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE payment_method END AS payment_method, CASE WHEN frequency_of_purchases IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE frequency_of_purchases END AS frequency_of_purchases
  FROM purchase_records
)
SELECT 1 AS position, 'source_file' AS column_name, 'string' AS data_type, CAST(count(source_file) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 2 AS position, 'line_number' AS column_name, 'bigint' AS data_type, CAST(count(line_number) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 3 AS position, 'landed_at' AS column_name, 'timestamp' AS data_type, CAST(count(landed_at) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 4 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, CAST(count(customer_id) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 5 AS position, 'age' AS column_name, 'int' AS data_type, CAST(count(age) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 6 AS position, 'gender' AS column_name, 'string' AS data_type, CAST(count(gender) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 7 AS position, 'item_purchased' AS column_name, 'string' AS data_type, CAST(count(item_purchased) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 8 AS position, 'category' AS column_name, 'string' AS data_type, CAST(count(category) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 9 AS position, 'purchase_amount' AS column_name, 'decimal(10,2)' AS data_type, CAST(count(purchase_amount) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 10 AS position, 'location' AS column_name, 'string' AS data_type, CAST(count(location) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 11 AS position, 'size' AS column_name, 'string' AS data_type, CAST(count(size) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 12 AS position, 'color' AS column_name, 'string' AS data_type, CAST(count(color) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 13 AS position, 'season' AS column_name, 'string' AS data_type, CAST(count(season) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 14 AS position, 'review_rating' AS column_name, 'double' AS data_type, CAST(count(review_rating) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 15 AS position, 'subscription_status' AS column_name, 'string' AS data_type, CAST(count(subscription_status) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 16 AS position, 'shipping_type' AS column_name, 'string' AS data_type, CAST(count(shipping_type) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 17 AS position, 'discount_applied' AS column_name, 'string' AS data_type, CAST(count(discount_applied) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 18 AS position, 'promo_code_used' AS column_name, 'string' AS data_type, CAST(count(promo_code_used) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 19 AS position, 'previous_purchases' AS column_name, 'int' AS data_type, CAST(count(previous_purchases) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 20 AS position, 'payment_method' AS column_name, 'string' AS data_type, CAST(count(payment_method) AS BIGINT) AS non_null FROM typed
UNION ALL
SELECT 21 AS position, 'frequency_of_purchases' AS column_name, 'string' AS data_type, CAST(count(frequency_of_purchases) AS BIGINT) AS non_null FROM typed
