WITH cells AS (
  SELECT loyalty_segment, discount_applied, sum(purchase_amount) AS revenue FROM fact_purchases GROUP BY loyalty_segment, discount_applied
),
disc AS (
  SELECT loyalty_segment, sum(purchase_amount) AS d FROM fact_purchases WHERE discount_applied GROUP BY loyalty_segment
)
SELECT c.loyalty_segment, c.discount_applied, CAST(c.revenue AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(d.d, 0) AS DECIMAL(20,2)) AS discounted_revenue,
       coalesce(CAST(d.d AS DOUBLE) / CAST(c.revenue AS DOUBLE), 0.0) AS promo_sales_ratio
FROM cells c LEFT JOIN disc d ON c.loyalty_segment IS NOT DISTINCT FROM d.loyalty_segment
