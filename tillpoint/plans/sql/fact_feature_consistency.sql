WITH f AS (
  SELECT *,
    CAST(purchase_amount * (previous_purchases + 1) AS DECIMAL(12,2)) AS clv_r,
    CASE WHEN purchase_frequency_days <> 0 THEN
      CAST(CAST(sign(purchase_amount) * ((abs(CAST(purchase_amount * 100 AS BIGINT)) * 730 + abs(purchase_frequency_days)) // (2 * abs(purchase_frequency_days))) * sign(purchase_frequency_days) AS DECIMAL(18,0))
           * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END AS annual_r,
    CASE WHEN review_rating > 0 AND review_rating <= 3 THEN 'Detractor' WHEN review_rating > 3 AND review_rating <= 4 THEN 'Passive' WHEN review_rating > 4 AND review_rating <= 5 THEN 'Promoter' END AS sent_r,
    CASE WHEN previous_purchases > -1 AND previous_purchases <= 4 THEN 'New' WHEN previous_purchases > 4 AND previous_purchases <= 14 THEN 'Regular' WHEN previous_purchases > 14 AND previous_purchases <= 29 THEN 'Loyal' WHEN previous_purchases > 29 AND previous_purchases <= 100 THEN 'Brand Advocate' END AS loy_r
  FROM fact_purchases
)
SELECT 'fact_purchases' AS table_name, 'estimated_clv' AS column_name,
       CAST(count(*) FILTER (WHERE purchase_amount IS NOT NULL AND previous_purchases IS NOT NULL) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE purchase_amount IS NOT NULL AND previous_purchases IS NOT NULL
                             AND NOT coalesce(estimated_clv = clv_r, FALSE)) AS BIGINT) AS mismatches FROM f
UNION ALL
SELECT 'fact_purchases', 'estimated_annual_spend',
       CAST(count(*) FILTER (WHERE purchase_amount IS NOT NULL AND purchase_frequency_days IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE purchase_amount IS NOT NULL AND purchase_frequency_days IS NOT NULL
                             AND NOT coalesce(estimated_annual_spend = annual_r, FALSE)) AS BIGINT) FROM f
UNION ALL
SELECT 'fact_purchases', 'sentiment_class', CAST(count(*) FILTER (WHERE review_rating IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE review_rating IS NOT NULL AND NOT coalesce(sentiment_class = sent_r, FALSE)) AS BIGINT) FROM f
UNION ALL
SELECT 'fact_purchases', 'loyalty_segment', CAST(count(*) FILTER (WHERE previous_purchases IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE previous_purchases IS NOT NULL AND NOT coalesce(loyalty_segment = loy_r, FALSE)) AS BIGINT) FROM f
UNION ALL
SELECT 'dim_customers', 'age_group', CAST(count(*) FILTER (WHERE age IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT coalesce(age_group = CASE WHEN age <= 25 THEN 'Young Adult' WHEN age <= 40 THEN 'Adult' WHEN age <= 60 THEN 'Middle-aged' ELSE 'Senior' END, FALSE)) AS BIGINT)
FROM dim_customers
