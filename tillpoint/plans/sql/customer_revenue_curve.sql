WITH spend AS (
  SELECT customer_id, CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS s FROM fact_purchases GROUP BY customer_id
),
tot AS (SELECT count(*) AS n, sum(s) AS total FROM spend)
SELECT customer_id, s AS total_customer_spend,
       CAST(sum(s) OVER (ORDER BY s DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS running_spend,
       CAST((SELECT total FROM tot) AS DECIMAL(30,2)) AS total_company_revenue,
       CASE WHEN (SELECT n FROM tot) <= 1 THEN 0.0
            ELSE CAST(rank() OVER (ORDER BY s DESC) - 1 AS DOUBLE) / CAST((SELECT n FROM tot) - 1 AS DOUBLE) END
         AS customer_percentile
FROM spend
