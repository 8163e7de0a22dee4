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
checked AS (
  SELECT DISTINCT source_file, line_number, unnest([
    CASE WHEN age IS NULL THEN 'not_null:age' END,
    CASE WHEN gender IS NULL THEN 'not_null:gender' END,
    CASE WHEN item_purchased IS NULL THEN 'not_null:item_purchased' END,
    CASE WHEN category IS NULL THEN 'not_null:category' END,
    CASE WHEN location IS NULL THEN 'not_null:location' END,
    CASE WHEN size IS NULL THEN 'not_null:size' END,
    CASE WHEN color IS NULL THEN 'not_null:color' END,
    CASE WHEN season IS NULL THEN 'not_null:season' END,
    CASE WHEN review_rating IS NULL THEN 'not_null:review_rating' END,
    CASE WHEN subscription_status IS NULL THEN 'not_null:subscription_status' END,
    CASE WHEN shipping_type IS NULL THEN 'not_null:shipping_type' END,
    CASE WHEN discount_applied IS NULL THEN 'not_null:discount_applied' END,
    CASE WHEN previous_purchases IS NULL THEN 'not_null:previous_purchases' END,
    CASE WHEN payment_method IS NULL THEN 'not_null:payment_method' END,
    CASE WHEN length(item_purchased) > 100 THEN 'max_length:item_purchased' END,
    CASE WHEN length(category) > 100 THEN 'max_length:category' END,
    CASE WHEN length(location) > 100 THEN 'max_length:location' END,
    CASE WHEN length(shipping_type) > 100 THEN 'max_length:shipping_type' END,
    CASE WHEN length(payment_method) > 100 THEN 'max_length:payment_method' END,
    CASE WHEN length(color) > 50 THEN 'max_length:color' END,
    CASE WHEN length(gender) > 20 THEN 'max_length:gender' END,
    CASE WHEN length(season) > 20 THEN 'max_length:season' END,
    CASE WHEN length(size) > 10 THEN 'max_length:size' END,
    CASE WHEN age < 18 OR age > 120 THEN 'age_range' END,
    CASE WHEN gender NOT IN ('Male', 'Female', 'Non-Binary', 'Other') THEN 'gender_values' END,
    CASE WHEN season NOT IN ('Spring', 'Summer', 'Fall', 'Winter') THEN 'season_values' END,
    CASE WHEN review_rating < 1 OR review_rating > 5 THEN 'rating_range' END,
    CASE WHEN purchase_amount <= 0 THEN 'amount_positive' END,
    CASE WHEN previous_purchases < 0 OR previous_purchases > 100 THEN 'loyalty_values' END
  ]) AS rule
  FROM flags
),
accepted AS (
  SELECT DISTINCT * FROM flags
  ANTI JOIN (SELECT source_file, line_number FROM checked WHERE rule IS NOT NULL) USING (source_file, line_number)
),
feat0 AS (
  SELECT *, CASE WHEN age <= 25 THEN 'Young Adult' WHEN age <= 40 THEN 'Adult' WHEN age <= 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
         CAST(CASE frequency_of_purchases WHEN 'Weekly' THEN 7 WHEN 'Bi-Weekly' THEN 14 WHEN 'Fortnightly' THEN 14 WHEN 'Monthly' THEN 30 WHEN 'Quarterly' THEN 90 WHEN 'Every 3 Months' THEN 90 WHEN 'Annually' THEN 365 ELSE 30 END AS INTEGER) AS purchase_frequency_days
  FROM accepted
),
feat AS (
  SELECT *,
    CAST(purchase_amount * (previous_purchases + 1) AS DECIMAL(12,2)) AS estimated_clv,
    CAST(CAST((CAST(purchase_amount * 100 AS BIGINT) * 730 + purchase_frequency_days) // (2 * purchase_frequency_days) AS DECIMAL(18,0))
         * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) AS estimated_annual_spend,
    CASE WHEN review_rating > 0 AND review_rating <= 3 THEN 'Detractor' WHEN review_rating > 3 AND review_rating <= 4 THEN 'Passive' WHEN review_rating > 4 AND review_rating <= 5 THEN 'Promoter' END AS sentiment_class,
    CASE WHEN previous_purchases > -1 AND previous_purchases <= 4 THEN 'New' WHEN previous_purchases > 4 AND previous_purchases <= 14 THEN 'Regular' WHEN previous_purchases > 14 AND previous_purchases <= 29 THEN 'Loyal' WHEN previous_purchases > 29 AND previous_purchases <= 100 THEN 'Brand Advocate' END AS loyalty_segment
  FROM feat0
),
products AS (
  SELECT min(product_id) AS product_id, item_name, category FROM dim_products GROUP BY item_name, category
  UNION ALL
  SELECT (SELECT coalesce(max(product_id), 0) FROM dim_products) + row_number() OVER (ORDER BY source_file, line_number), item_name, category
  FROM (SELECT source_file, line_number, item_purchased AS item_name, category AS category FROM accepted QUALIFY row_number() OVER (PARTITION BY item_purchased, category ORDER BY source_file, line_number) = 1)
  ANTI JOIN dim_products USING (item_name, category)
),
locations AS (
  SELECT min(location_id) AS location_id, location_name FROM dim_locations GROUP BY location_name
  UNION ALL
  SELECT (SELECT coalesce(max(location_id), 0) FROM dim_locations) + row_number() OVER (ORDER BY source_file, line_number), location_name
  FROM (SELECT source_file, line_number, location AS location_name FROM accepted QUALIFY row_number() OVER (PARTITION BY location ORDER BY source_file, line_number) = 1)
  ANTI JOIN dim_locations USING (location_name)
),
shipping AS (
  SELECT min(shipping_id) AS shipping_id, shipping_type FROM dim_shipping GROUP BY shipping_type
  UNION ALL
  SELECT (SELECT coalesce(max(shipping_id), 0) FROM dim_shipping) + row_number() OVER (ORDER BY source_file, line_number), shipping_type
  FROM (SELECT source_file, line_number, shipping_type AS shipping_type FROM accepted QUALIFY row_number() OVER (PARTITION BY shipping_type ORDER BY source_file, line_number) = 1)
  ANTI JOIN dim_shipping USING (shipping_type)
),
payment AS (
  SELECT min(payment_id) AS payment_id, payment_method FROM dim_payment GROUP BY payment_method
  UNION ALL
  SELECT (SELECT coalesce(max(payment_id), 0) FROM dim_payment) + row_number() OVER (ORDER BY source_file, line_number), payment_method
  FROM (SELECT source_file, line_number, payment_method AS payment_method FROM accepted QUALIFY row_number() OVER (PARTITION BY payment_method ORDER BY source_file, line_number) = 1)
  ANTI JOIN dim_payment USING (payment_method)
)
SELECT (SELECT coalesce(max(purchase_id), 0) FROM fact_purchases) + row_number() OVER (ORDER BY f.source_file, f.line_number) AS purchase_id,
       f.customer_id, p.product_id, l.location_id, s.shipping_id, y.payment_id,
       f.size, f.color, f.season, CAST(ROUND(f.review_rating, 2) AS DECIMAL(3,2)) AS review_rating,
       f.review_rating_imputed, f.discount_applied, f.purchase_amount, f.previous_purchases,
       f.purchase_frequency_days, f.estimated_clv, f.estimated_annual_spend, f.sentiment_class, f.loyalty_segment
FROM feat f
LEFT JOIN products p ON f.item_purchased IS NOT DISTINCT FROM p.item_name AND f.category IS NOT DISTINCT FROM p.category
LEFT JOIN locations l ON f.location IS NOT DISTINCT FROM l.location_name
LEFT JOIN shipping s ON f.shipping_type IS NOT DISTINCT FROM s.shipping_type
LEFT JOIN payment y ON f.payment_method IS NOT DISTINCT FROM y.payment_method
