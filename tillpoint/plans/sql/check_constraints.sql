SELECT 'dim_customers' AS table_name, 'age_range' AS rule, CAST(count(*) FILTER (WHERE NOT (age BETWEEN 18 AND 120)) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'gender_values' AS rule, CAST(count(*) FILTER (WHERE NOT (gender IN ('Male', 'Female', 'Non-Binary', 'Other'))) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'fact_purchases' AS table_name, 'season_values' AS rule, CAST(count(*) FILTER (WHERE NOT (season IN ('Spring', 'Summer', 'Fall', 'Winter'))) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'rating_range' AS rule, CAST(count(*) FILTER (WHERE NOT (review_rating BETWEEN 1 AND 5)) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'amount_positive' AS rule, CAST(count(*) FILTER (WHERE NOT (purchase_amount > 0)) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'previous_nonnegative' AS rule, CAST(count(*) FILTER (WHERE NOT (previous_purchases >= 0)) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'frequency_positive' AS rule, CAST(count(*) FILTER (WHERE NOT (purchase_frequency_days > 0)) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'clv_nonnegative' AS rule, CAST(count(*) FILTER (WHERE NOT (estimated_clv >= 0)) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'annual_spend_nonnegative' AS rule, CAST(count(*) FILTER (WHERE NOT (estimated_annual_spend >= 0)) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'sentiment_values' AS rule, CAST(count(*) FILTER (WHERE NOT (sentiment_class IN ('Detractor', 'Passive', 'Promoter'))) AS BIGINT) AS violations FROM fact_purchases
UNION ALL
SELECT 'fact_purchases' AS table_name, 'loyalty_values' AS rule, CAST(count(*) FILTER (WHERE NOT (loyalty_segment IN ('New', 'Regular', 'Loyal', 'Brand Advocate'))) AS BIGINT) AS violations FROM fact_purchases
