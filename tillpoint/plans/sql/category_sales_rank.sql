WITH cats AS (SELECT DISTINCT category FROM dim_products),
seasons AS (SELECT DISTINCT season FROM fact_purchases),
rev AS (
  SELECT f.season, p.category, sum(f.purchase_amount) AS revenue
  FROM fact_purchases f JOIN dim_products p ON f.product_id = p.product_id GROUP BY f.season, p.category
),
cells AS (
  SELECT s.season, c.category, r.revenue
  FROM seasons s CROSS JOIN cats c
  LEFT JOIN rev r ON r.season IS NOT DISTINCT FROM s.season AND r.category IS NOT DISTINCT FROM c.category
)
SELECT season, category, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY season ORDER BY coalesce(revenue, 0) DESC) AS INTEGER) AS category_rank
FROM cells
