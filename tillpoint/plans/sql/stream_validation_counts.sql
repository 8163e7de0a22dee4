WITH typed AS (
  SELECT source_file, CAST(line_number AS BIGINT) AS line_number, timezone('UTC', landed_at) AS landed_at,
         customer_id, age, CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE gender END AS gender, CASE WHEN item_purchased IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE item_purchased END AS item_purchased, CASE WHEN category IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE category END AS category,
         CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2)) AS purchase_amount,
         CASE WHEN location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE location END AS location, CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE size END AS size, CASE WHEN color IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE color END AS color, CASE WHEN season IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE season END AS season, review_rating,
         CASE WHEN subscription_status IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE subscription_status END AS subscription_status, CASE WHEN shipping_type IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE shipping_type END AS shipping_type, CASE WHEN discount_applied IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE discount_applied END AS discount_applied,
         CASE WHEN promo_code_used IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE promo_code_used END AS promo_code_used, previous_purchases, CASE WHEN payment_method IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE payment_method END AS payment_method, CASE WHEN frequency_of_purchases IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE frequency_of_purchases END AS frequency_of_purchases
  FROM purchase_records
),
lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_number ORDER BY landed_at) AS rn FROM typed
  ) WHERE rn = 1
),
c AS (
  SELECT count(*) FILTER (WHERE age < 18 OR age > 120) AS age_range,
         count(*) FILTER (WHERE review_rating IS NULL) AS missing_rating,
         count(*) FILTER (WHERE frequency_of_purchases IS NULL OR frequency_of_purchases NOT IN
           ('Weekly', 'Bi-Weekly', 'Fortnightly', 'Monthly', 'Quarterly', 'Every 3 Months', 'Annually')) AS unmapped_frequency,
         count(*) FILTER (WHERE NOT coalesce(subscription_status IN ('Yes', 'No') AND discount_applied IN ('Yes', 'No'), FALSE)) AS bad_yes_no,
         (SELECT count(*) FROM purchase_records) - count(*) AS repeated_delivery
  FROM lines
)
SELECT 'age_range' AS rule, CAST(age_range AS BIGINT) AS violations FROM c
UNION ALL SELECT 'missing_rating', CAST(missing_rating AS BIGINT) FROM c
UNION ALL SELECT 'unmapped_frequency', CAST(unmapped_frequency AS BIGINT) FROM c
UNION ALL SELECT 'bad_yes_no', CAST(bad_yes_no AS BIGINT) FROM c
UNION ALL SELECT 'repeated_delivery', CAST(repeated_delivery AS BIGINT) FROM c
