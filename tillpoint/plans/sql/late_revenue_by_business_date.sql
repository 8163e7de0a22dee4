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
  SELECT source_file, line_number, min(landed_at) AS landed_at, min(purchase_amount) AS purchase_amount
  FROM typed GROUP BY source_file, line_number
),
d AS (
  SELECT *, CAST(split_part(source_file, '/', 2) AS DATE) AS business_date,
         epoch_us(landed_at) - epoch_us(CAST(CAST(split_part(source_file, '/', 2) AS DATE) AS TIMESTAMP)) >= 48 * 3600000000 AS late
  FROM lines
)
SELECT business_date, CAST(count(*) AS BIGINT) AS lines, CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(purchase_amount) FILTER (WHERE late), 0) AS DECIMAL(20,2)) AS late_revenue,
       coalesce(CAST(coalesce(sum(purchase_amount) FILTER (WHERE late), 0) AS DOUBLE) / CAST(sum(purchase_amount) AS DOUBLE), 0.0)
         AS late_revenue_share
FROM d GROUP BY business_date
