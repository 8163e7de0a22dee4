SELECT p.category, f.season,
         CAST(sum(f.purchase_amount) AS DECIMAL(20,2)) AS total_revenue,
         CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(f.purchase_amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_order_value,
         coalesce(CAST(sum(f.purchase_amount) FILTER (WHERE f.discount_applied) AS DOUBLE) / CAST(sum(f.purchase_amount) AS DOUBLE), 0.0)
           AS promo_sales_ratio,
         CAST(sum(f.estimated_clv) AS DECIMAL(22,2)) AS total_clv,
         CAST(sum(f.estimated_clv) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_clv,
         CAST(count(DISTINCT f.customer_id) FILTER (WHERE f.previous_purchases > 0)
              + coalesce(max(CASE WHEN f.previous_purchases > 0 AND f.customer_id IS NULL THEN 1 ELSE 0 END), 0) AS DOUBLE)
           / CAST(count(DISTINCT f.customer_id) + coalesce(max(CASE WHEN f.customer_id IS NULL THEN 1 ELSE 0 END), 0) AS DOUBLE)
           AS repeat_purchase_rate,
         CAST(count(*) FILTER (WHERE f.review_rating >= 4.0) - count(*) FILTER (WHERE f.review_rating <= 3.0) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS nps_proxy
FROM fact_purchases f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category, f.season
