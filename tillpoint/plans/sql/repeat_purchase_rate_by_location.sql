WITH g AS (
  SELECT l.location_name,
         count(DISTINCT f.customer_id) + coalesce(max(CASE WHEN f.customer_id IS NULL THEN 1 ELSE 0 END), 0) AS customers,
         count(DISTINCT f.customer_id) FILTER (WHERE f.previous_purchases > 0)
           + coalesce(max(CASE WHEN f.previous_purchases > 0 AND f.customer_id IS NULL THEN 1 ELSE 0 END), 0) AS repeat_customers
  FROM fact_purchases f LEFT JOIN dim_locations l ON f.location_id = l.location_id
  GROUP BY l.location_name
)
SELECT location_name, CAST(customers AS BIGINT) AS customers, CAST(repeat_customers AS BIGINT) AS repeat_customers,
       CAST(repeat_customers AS DOUBLE) / CAST(customers AS DOUBLE) AS repeat_purchase_rate
FROM g
