WITH typed AS (
  SELECT source_file, CAST(line_number AS BIGINT) AS line_number, timezone('UTC', landed_at) AS landed_at,
         customer_id, age, CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE gender END AS gender, CASE WHEN item_purchased IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE item_purchased END AS item_purchased, CASE WHEN category IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE category END AS category,
         CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2)) AS purchase_amount,
         CASE WHEN location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE location END AS location, CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE size END AS size, CASE WHEN color IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE color END AS color, CASE WHEN season IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE season END AS season, review_rating,
         CASE WHEN subscription_status IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE subscription_status END AS subscription_status, CASE WHEN shipping_type IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE shipping_type END AS shipping_type, CASE WHEN discount_applied IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE discount_applied END AS discount_applied,
         CASE WHEN promo_code_used IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE promo_code_used END AS promo_code_used, previous_purchases, CASE WHEN payment_method IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE payment_method END AS payment_method, CASE WHEN frequency_of_purchases IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE frequency_of_purchases END AS frequency_of_purchases
  FROM purchase_records
),
cat_med AS (
  SELECT category, median(review_rating) AS m FROM typed WHERE category IS NOT NULL GROUP BY category
),
after AS (
  SELECT t.* REPLACE (coalesce(t.review_rating, c.m) AS review_rating) FROM typed t LEFT JOIN cat_med c ON t.category = c.category
)
SELECT 'source_file' AS column_name, CAST((SELECT count(*) FROM typed WHERE source_file IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE source_file IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'line_number' AS column_name, CAST((SELECT count(*) FROM typed WHERE line_number IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE line_number IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'landed_at' AS column_name, CAST((SELECT count(*) FROM typed WHERE landed_at IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE landed_at IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'customer_id' AS column_name, CAST((SELECT count(*) FROM typed WHERE customer_id IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE customer_id IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'age' AS column_name, CAST((SELECT count(*) FROM typed WHERE age IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE age IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'gender' AS column_name, CAST((SELECT count(*) FROM typed WHERE gender IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE gender IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'item_purchased' AS column_name, CAST((SELECT count(*) FROM typed WHERE item_purchased IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE item_purchased IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'category' AS column_name, CAST((SELECT count(*) FROM typed WHERE category IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE category IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'purchase_amount' AS column_name, CAST((SELECT count(*) FROM typed WHERE purchase_amount IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE purchase_amount IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'location' AS column_name, CAST((SELECT count(*) FROM typed WHERE location IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE location IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'size' AS column_name, CAST((SELECT count(*) FROM typed WHERE size IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE size IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'color' AS column_name, CAST((SELECT count(*) FROM typed WHERE color IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE color IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'season' AS column_name, CAST((SELECT count(*) FROM typed WHERE season IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE season IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'review_rating' AS column_name, CAST((SELECT count(*) FROM typed WHERE review_rating IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE review_rating IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'subscription_status' AS column_name, CAST((SELECT count(*) FROM typed WHERE subscription_status IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE subscription_status IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'shipping_type' AS column_name, CAST((SELECT count(*) FROM typed WHERE shipping_type IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE shipping_type IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'discount_applied' AS column_name, CAST((SELECT count(*) FROM typed WHERE discount_applied IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE discount_applied IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'promo_code_used' AS column_name, CAST((SELECT count(*) FROM typed WHERE promo_code_used IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE promo_code_used IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'previous_purchases' AS column_name, CAST((SELECT count(*) FROM typed WHERE previous_purchases IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE previous_purchases IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'payment_method' AS column_name, CAST((SELECT count(*) FROM typed WHERE payment_method IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE payment_method IS NULL) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'frequency_of_purchases' AS column_name, CAST((SELECT count(*) FROM typed WHERE frequency_of_purchases IS NULL) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FROM after WHERE frequency_of_purchases IS NULL) AS BIGINT) AS nulls_after
