WITH spend AS (
  SELECT customer_id, sum(purchase_amount) AS s FROM fact_purchases GROUP BY customer_id
),
tot AS (SELECT count(*) AS n, sum(s) AS total FROM spend),
curve AS (
  SELECT customer_id, s,
         CASE WHEN (SELECT n FROM tot) <= 1 THEN 0.0
              ELSE CAST(rank() OVER (ORDER BY s DESC) - 1 AS DOUBLE) / CAST((SELECT n FROM tot) - 1 AS DOUBLE) END AS pct
  FROM spend
),
tiers AS (
  SELECT CASE WHEN pct <= 0.20 THEN 'Top 20% (High Value Customers)'
              WHEN pct <= 0.50 THEN 'Mid 20%-50% (Core Customers)'
              ELSE 'Bottom 50% (Long Tail Customers)' END AS customer_tier,
         count(customer_id) AS total_customers, count(*) AS groups, sum(s) AS revenue
  FROM curve GROUP BY 1
)
SELECT customer_tier, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(revenue AS DECIMAL(20,2)) AS total_revenue_generated,
       CAST(CAST((2 * (10000 * CAST((revenue) * 100 AS HUGEINT)) + (CAST(((SELECT total FROM tot)) * 100 AS HUGEINT))) // (2 * (CAST(((SELECT total FROM tot)) * 100 AS HUGEINT))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS revenue_contribution_pct,
       CAST(CAST((2 * (CAST((revenue) * 100 AS HUGEINT)) + (groups)) // (2 * (groups)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS average_spend_per_customer
FROM tiers
