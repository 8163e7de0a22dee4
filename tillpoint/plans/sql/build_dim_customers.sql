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
filled1 AS (
  SELECT t.* REPLACE (coalesce(t.review_rating, c.m) AS review_rating), t.review_rating IS NULL AS review_rating_imputed
  FROM typed t LEFT JOIN cat_med c ON t.category = c.category
),
filled AS (
  SELECT * REPLACE (coalesce(review_rating, (SELECT median(review_rating) FROM filled1)) AS review_rating) FROM filled1
),
flags AS (
  SELECT * EXCLUDE (promo_code_used, landed_at) REPLACE (
    CASE WHEN subscription_status = 'Yes' THEN TRUE WHEN subscription_status = 'No' THEN FALSE END AS subscription_status,
    CASE WHEN discount_applied = 'Yes' THEN TRUE WHEN discount_applied = 'No' THEN FALSE END AS discount_applied)
  FROM filled
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_number) AS rn FROM flags
  ) WHERE rn = 1
)
SELECT customer_id, age, CASE WHEN age <= 25 THEN 'Young Adult' WHEN age <= 40 THEN 'Adult' WHEN age <= 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group, gender, subscription_status FROM clean
