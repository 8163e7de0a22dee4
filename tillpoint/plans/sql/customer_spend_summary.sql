WITH g AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS total_spend,
         count(*) FILTER (WHERE discount_applied) AS discounted_orders,
         CAST(sum(estimated_clv) AS DECIMAL(22,2)) AS total_clv,
         min(purchase_id) AS first_purchase_id, max(purchase_id) AS last_purchase_id
  FROM fact_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, total_spend,
       CAST(CAST((2 * (CAST((total_spend) * 100 AS HUGEINT)) + (orders)) // (2 * (orders)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS average_order_value,
       CAST(discounted_orders AS BIGINT) AS discounted_orders, total_clv,
       CAST(first_purchase_id AS BIGINT) AS first_purchase_id, CAST(last_purchase_id AS BIGINT) AS last_purchase_id
FROM g
