WITH g AS (
  SELECT s.shipping_type, count(*) AS n, sum(f.purchase_amount) AS revenue, sum(f.review_rating) AS rs,
         count(f.review_rating) AS rated, count(*) FILTER (WHERE c.subscription_status) AS subs
  FROM fact_purchases f
  JOIN dim_shipping s ON f.shipping_id = s.shipping_id
  JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY s.shipping_type
)
SELECT shipping_type, CAST(n AS BIGINT) AS shipment_volume,
       CAST(CAST((2 * (CAST((revenue) * 100 AS HUGEINT)) + (n)) // (2 * (n)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS average_order_value,
       CASE WHEN rated > 0 THEN CAST(CAST((2 * (CAST((rs) * 100 AS HUGEINT)) + (rated)) // (2 * (rated)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) END AS average_customer_rating,
       CAST(CAST((2 * (10000 * subs) + (n)) // (2 * (n)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS subscriber_ratio_pct
FROM g
