WITH g AS (
  SELECT product_id, season, count(*) AS orders, CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS revenue
  FROM fact_purchases
  GROUP BY product_id, season
), s AS (
  SELECT season, sum(orders) AS season_orders, sum(revenue) AS season_revenue, sum(sum(revenue)) OVER () AS company_revenue
  FROM g
  GROUP BY season
), cells AS (
  SELECT g.product_id, g.season, g.orders, g.revenue, s.season_orders,
         coalesce(CAST(g.revenue AS DOUBLE) / nullif(CAST(sum(g.revenue) OVER (PARTITION BY g.product_id) AS DOUBLE), 0), 0.0)
           AS item_season_share,
         coalesce(CAST(s.season_revenue AS DOUBLE) / nullif(CAST(s.company_revenue AS DOUBLE), 0), 0.0) AS company_season_share
  FROM g JOIN s ON g.season IS NOT DISTINCT FROM s.season
)
SELECT c.product_id, p.item_name, p.category, c.season, CAST(c.orders AS BIGINT) AS orders, c.revenue,
       CAST(c.season_orders AS BIGINT) AS season_orders, c.item_season_share, c.company_season_share,
       coalesce(c.item_season_share / nullif(c.company_season_share, 0), 0.0) AS seasonality_index
FROM cells c LEFT JOIN dim_products p ON c.product_id = p.product_id
