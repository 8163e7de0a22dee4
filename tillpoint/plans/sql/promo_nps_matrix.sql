WITH g AS (
  SELECT loyalty_segment, discount_applied, count(*) AS n, sum(purchase_amount) AS revenue,
         count(*) FILTER (WHERE review_rating >= 4.0) - count(*) FILTER (WHERE review_rating <= 3.0) AS net
  FROM fact_purchases GROUP BY loyalty_segment, discount_applied
)
SELECT loyalty_segment, discount_applied, CAST(n AS BIGINT) AS total_orders,
       CAST(CAST((2 * (CAST((revenue) * 100 AS HUGEINT)) + (n)) // (2 * (n)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS average_order_value,
       CAST(revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(CAST((sign(CAST(10000 * net AS HUGEINT)) * ((2 * abs(CAST(10000 * net AS HUGEINT)) + (n)) // (2 * (n)))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS nps_proxy_pct
FROM g
