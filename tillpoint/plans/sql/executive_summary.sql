WITH k AS (
  SELECT CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS total_revenue,
         CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(purchase_amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_order_value,
         coalesce(CAST(sum(purchase_amount) FILTER (WHERE discount_applied) AS DOUBLE) / CAST(sum(purchase_amount) AS DOUBLE), 0.0)
           AS promo_sales_ratio,
         CAST(sum(estimated_clv) AS DECIMAL(22,2)) AS total_clv,
         CAST(sum(estimated_clv) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_clv,
         CAST(count(DISTINCT customer_id) FILTER (WHERE previous_purchases > 0)
              + coalesce(max(CASE WHEN previous_purchases > 0 AND customer_id IS NULL THEN 1 ELSE 0 END), 0) AS DOUBLE)
           / CAST(count(DISTINCT customer_id) + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS DOUBLE)
           AS repeat_purchase_rate,
         CAST(count(*) FILTER (WHERE review_rating >= 4.0) - count(*) FILTER (WHERE review_rating <= 3.0) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS nps_proxy
  FROM fact_purchases
)
SELECT 'Executive Financial Summary - All Genders | Season: All Seasons' AS title, total_revenue, order_count,
       average_order_value, promo_sales_ratio, total_clv, average_clv, repeat_purchase_rate, nps_proxy,
       CASE WHEN total_revenue > 50000 THEN '#107C41' ELSE '#C8102E' END AS status_color
FROM k
