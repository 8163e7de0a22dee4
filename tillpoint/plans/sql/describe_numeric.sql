WITH typed AS (
  SELECT source_file, CAST(line_number AS BIGINT) AS line_number, timezone('UTC', landed_at) AS landed_at,
         customer_id, age, CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE gender END AS gender, CASE WHEN item_purchased IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE item_purchased END AS item_purchased, CASE WHEN category IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE category END AS category,
         CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2)) AS purchase_amount,
         CASE WHEN location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE location END AS location, CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE size END AS size, CASE WHEN color IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE color END AS color, CASE WHEN season IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE season END AS season, review_rating,
         CASE WHEN subscription_status IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE subscription_status END AS subscription_status, CASE WHEN shipping_type IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE shipping_type END AS shipping_type, CASE WHEN discount_applied IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE discount_applied END AS discount_applied,
         CASE WHEN promo_code_used IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE promo_code_used END AS promo_code_used, previous_purchases, CASE WHEN payment_method IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE payment_method END AS payment_method, CASE WHEN frequency_of_purchases IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE frequency_of_purchases END AS frequency_of_purchases
  FROM purchase_records
)
SELECT 'customer_id' AS column_name, CAST(count(customer_id) AS BIGINT) AS count, avg(CAST(customer_id AS DOUBLE)) AS mean, stddev_samp(CAST(customer_id AS DOUBLE)) AS std, CAST(min(customer_id) AS DOUBLE) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS q75, CAST(max(customer_id) AS DOUBLE) AS max FROM typed
UNION ALL
SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS count, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS q75, CAST(max(age) AS DOUBLE) AS max FROM typed
UNION ALL
SELECT 'purchase_amount' AS column_name, CAST(count(purchase_amount) AS BIGINT) AS count, avg(CAST(purchase_amount AS DOUBLE)) AS mean, stddev_samp(CAST(purchase_amount AS DOUBLE)) AS std, CAST(min(purchase_amount) AS DOUBLE) AS min, quantile_cont(CAST(purchase_amount AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(purchase_amount AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(purchase_amount AS DOUBLE), 0.75) AS q75, CAST(max(purchase_amount) AS DOUBLE) AS max FROM typed
UNION ALL
SELECT 'review_rating' AS column_name, CAST(count(review_rating) AS BIGINT) AS count, avg(CAST(review_rating AS DOUBLE)) AS mean, stddev_samp(CAST(review_rating AS DOUBLE)) AS std, CAST(min(review_rating) AS DOUBLE) AS min, quantile_cont(CAST(review_rating AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(review_rating AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(review_rating AS DOUBLE), 0.75) AS q75, CAST(max(review_rating) AS DOUBLE) AS max FROM typed
UNION ALL
SELECT 'previous_purchases' AS column_name, CAST(count(previous_purchases) AS BIGINT) AS count, avg(CAST(previous_purchases AS DOUBLE)) AS mean, stddev_samp(CAST(previous_purchases AS DOUBLE)) AS std, CAST(min(previous_purchases) AS DOUBLE) AS min, quantile_cont(CAST(previous_purchases AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(previous_purchases AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(previous_purchases AS DOUBLE), 0.75) AS q75, CAST(max(previous_purchases) AS DOUBLE) AS max FROM typed
