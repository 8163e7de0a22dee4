WITH j AS (
  SELECT p.category, f.size, f.color, f.purchase_amount FROM fact_purchases f JOIN dim_products p ON f.product_id = p.product_id
),
colors AS (
  SELECT category, size, color, count(*) AS n FROM j GROUP BY category, size, color
),
top AS (
  SELECT category, size, color FROM (
    SELECT *, row_number() OVER (PARTITION BY category, size ORDER BY n DESC, color ASC) AS rn FROM colors
  ) WHERE rn = 1
),
agg AS (
  SELECT category, size, count(*) AS units_sold, CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS total_sales FROM j GROUP BY category, size
)
SELECT a.category, a.size, CAST(a.units_sold AS BIGINT) AS units_sold, a.total_sales, t.color AS top_performing_color
FROM agg a LEFT JOIN top t ON a.category IS NOT DISTINCT FROM t.category AND a.size IS NOT DISTINCT FROM t.size
