WITH items AS (
  SELECT p.category, p.item_name, CAST(sum(f.purchase_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS orders
  FROM fact_purchases f JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY p.category, p.item_name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, item_name ASC) AS INTEGER) AS rank FROM items
)
SELECT category, rank, item_name, revenue, CAST(orders AS BIGINT) AS orders FROM ranked WHERE rank <= 3
