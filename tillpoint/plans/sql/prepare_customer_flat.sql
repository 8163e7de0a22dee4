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
filled AS (
  SELECT t.* REPLACE (coalesce(t.review_rating, c.m) AS review_rating) FROM typed t LEFT JOIN cat_med c ON t.category = c.category
),
edges AS (
  SELECT quantile_cont(age, 0.0) AS q0, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS q2,
         quantile_cont(age, 0.75) AS q3, quantile_cont(age, 1.0) AS q4
  FROM typed
)
SELECT source_file, line_number, customer_id, age, gender, item_purchased, category, purchase_amount, location, size,
       color, season, review_rating, subscription_status, shipping_type, discount_applied, previous_purchases,
       payment_method, frequency_of_purchases,
       CASE WHEN age IS NULL THEN NULL
            WHEN age >= q0 AND age <= q1 THEN 'Young Adult'
            WHEN age >= q0 AND age <= q2 THEN 'Adult'
            WHEN age >= q0 AND age <= q3 THEN 'Middle-aged'
            WHEN age >= q0 AND age <= q4 THEN 'Senior' END AS age_group,
       CAST(CASE frequency_of_purchases WHEN 'Weekly' THEN 7 WHEN 'Bi-Weekly' THEN 14 WHEN 'Fortnightly' THEN 14 WHEN 'Monthly' THEN 30 WHEN 'Quarterly' THEN 90 WHEN 'Every 3 Months' THEN 90 WHEN 'Annually' THEN 365 ELSE NULL END AS INTEGER) AS purchase_frequency_days
FROM filled, edges
