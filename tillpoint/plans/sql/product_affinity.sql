WITH bought AS (
  SELECT DISTINCT f.customer_id, p.product_id, p.item_name
  FROM fact_purchases f JOIN dim_products p USING (product_id) WHERE f.customer_id IS NOT NULL
),
sizes AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, a.item_name AS item_a, b.item_name AS item_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, item_a, item_b, customers_both, x.n AS customers_a, y.n AS customers_b,
       customers_both / (SELECT count(DISTINCT customer_id) FROM bought) AS support,
       customers_both / x.n AS confidence_a_to_b, customers_both / y.n AS confidence_b_to_a,
       CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sizes x ON x.product_id = product_a JOIN sizes y ON y.product_id = product_b
