SELECT l.location_name, p.category, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.purchase_amount) AS DECIMAL(20,2)) AS revenue, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact_purchases f
JOIN dim_locations l ON f.location_id = l.location_id
JOIN dim_products p ON f.product_id = p.product_id
GROUP BY l.location_name, p.category
