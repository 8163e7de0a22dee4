WITH g AS (
  SELECT f.season, p.payment_method, count(*) AS orders, sum(f.purchase_amount) AS revenue
  FROM fact_purchases f LEFT JOIN dim_payment p ON f.payment_id = p.payment_id
  GROUP BY f.season, p.payment_method
)
SELECT season, payment_method, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       coalesce(CAST(orders AS DOUBLE) / CAST(sum(orders) OVER (PARTITION BY season) AS DOUBLE), 0.0) AS order_share,
       coalesce(CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY season) AS DOUBLE), 0.0) AS revenue_share
FROM g
