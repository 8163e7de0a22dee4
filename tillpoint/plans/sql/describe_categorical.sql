WITH typed AS (
  SELECT source_file, CAST(line_number AS BIGINT) AS line_number, timezone('UTC', landed_at) AS landed_at,
         customer_id, age, CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE gender END AS gender, CASE WHEN item_purchased IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE item_purchased END AS item_purchased, CASE WHEN category IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE category END AS category,
         CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2)) AS purchase_amount,
         CASE WHEN location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE location END AS location, CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE size END AS size, CASE WHEN color IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE color END AS color, CASE WHEN season IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE season END AS season, review_rating,
         CASE WHEN subscription_status IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE subscription_status END AS subscription_status, CASE WHEN shipping_type IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE shipping_type END AS shipping_type, CASE WHEN discount_applied IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE discount_applied END AS discount_applied,
         CASE WHEN promo_code_used IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE promo_code_used END AS promo_code_used, previous_purchases, CASE WHEN payment_method IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE payment_method END AS payment_method, CASE WHEN frequency_of_purchases IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE frequency_of_purchases END AS frequency_of_purchases
  FROM purchase_records
)
SELECT 'gender' AS column_name, CAST(count(gender) AS BIGINT) AS count, CAST(count(DISTINCT gender) AS BIGINT) AS unique, (SELECT gender FROM typed WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'item_purchased' AS column_name, CAST(count(item_purchased) AS BIGINT) AS count, CAST(count(DISTINCT item_purchased) AS BIGINT) AS unique, (SELECT item_purchased FROM typed WHERE item_purchased IS NOT NULL GROUP BY item_purchased ORDER BY count(*) DESC, item_purchased ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE item_purchased IS NOT NULL GROUP BY item_purchased ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'category' AS column_name, CAST(count(category) AS BIGINT) AS count, CAST(count(DISTINCT category) AS BIGINT) AS unique, (SELECT category FROM typed WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'location' AS column_name, CAST(count(location) AS BIGINT) AS count, CAST(count(DISTINCT location) AS BIGINT) AS unique, (SELECT location FROM typed WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC, location ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'size' AS column_name, CAST(count(size) AS BIGINT) AS count, CAST(count(DISTINCT size) AS BIGINT) AS unique, (SELECT size FROM typed WHERE size IS NOT NULL GROUP BY size ORDER BY count(*) DESC, size ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE size IS NOT NULL GROUP BY size ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'color' AS column_name, CAST(count(color) AS BIGINT) AS count, CAST(count(DISTINCT color) AS BIGINT) AS unique, (SELECT color FROM typed WHERE color IS NOT NULL GROUP BY color ORDER BY count(*) DESC, color ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE color IS NOT NULL GROUP BY color ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'season' AS column_name, CAST(count(season) AS BIGINT) AS count, CAST(count(DISTINCT season) AS BIGINT) AS unique, (SELECT season FROM typed WHERE season IS NOT NULL GROUP BY season ORDER BY count(*) DESC, season ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE season IS NOT NULL GROUP BY season ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'subscription_status' AS column_name, CAST(count(subscription_status) AS BIGINT) AS count, CAST(count(DISTINCT subscription_status) AS BIGINT) AS unique, (SELECT subscription_status FROM typed WHERE subscription_status IS NOT NULL GROUP BY subscription_status ORDER BY count(*) DESC, subscription_status ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE subscription_status IS NOT NULL GROUP BY subscription_status ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'shipping_type' AS column_name, CAST(count(shipping_type) AS BIGINT) AS count, CAST(count(DISTINCT shipping_type) AS BIGINT) AS unique, (SELECT shipping_type FROM typed WHERE shipping_type IS NOT NULL GROUP BY shipping_type ORDER BY count(*) DESC, shipping_type ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE shipping_type IS NOT NULL GROUP BY shipping_type ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'discount_applied' AS column_name, CAST(count(discount_applied) AS BIGINT) AS count, CAST(count(DISTINCT discount_applied) AS BIGINT) AS unique, (SELECT discount_applied FROM typed WHERE discount_applied IS NOT NULL GROUP BY discount_applied ORDER BY count(*) DESC, discount_applied ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE discount_applied IS NOT NULL GROUP BY discount_applied ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'promo_code_used' AS column_name, CAST(count(promo_code_used) AS BIGINT) AS count, CAST(count(DISTINCT promo_code_used) AS BIGINT) AS unique, (SELECT promo_code_used FROM typed WHERE promo_code_used IS NOT NULL GROUP BY promo_code_used ORDER BY count(*) DESC, promo_code_used ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE promo_code_used IS NOT NULL GROUP BY promo_code_used ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'payment_method' AS column_name, CAST(count(payment_method) AS BIGINT) AS count, CAST(count(DISTINCT payment_method) AS BIGINT) AS unique, (SELECT payment_method FROM typed WHERE payment_method IS NOT NULL GROUP BY payment_method ORDER BY count(*) DESC, payment_method ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE payment_method IS NOT NULL GROUP BY payment_method ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
UNION ALL
SELECT 'frequency_of_purchases' AS column_name, CAST(count(frequency_of_purchases) AS BIGINT) AS count, CAST(count(DISTINCT frequency_of_purchases) AS BIGINT) AS unique, (SELECT frequency_of_purchases FROM typed WHERE frequency_of_purchases IS NOT NULL GROUP BY frequency_of_purchases ORDER BY count(*) DESC, frequency_of_purchases ASC LIMIT 1) AS top, (SELECT CAST(count(*) AS BIGINT) FROM typed WHERE frequency_of_purchases IS NOT NULL GROUP BY frequency_of_purchases ORDER BY count(*) DESC LIMIT 1) AS freq FROM typed
