WITH g AS (
  SELECT l.location_name, p.category, f.season, CAST(sum(f.purchase_amount) AS DECIMAL(20,2)) AS total_revenue
  FROM fact_purchases f
  LEFT JOIN dim_locations l ON f.location_id = l.location_id
  LEFT JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY l.location_name, p.category, f.season
)
SELECT location_name, category, season, total_revenue, total_revenue > 50000 AS target_met,
       CASE WHEN total_revenue > 50000 THEN '#107C41' ELSE '#C8102E' END AS status_color
FROM g
