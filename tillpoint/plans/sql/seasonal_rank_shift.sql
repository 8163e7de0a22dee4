WITH rev AS (
  SELECT f.season, p.category, CAST(sum(f.purchase_amount) AS DECIMAL(20,2)) AS current_season_revenue
  FROM fact_purchases f JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY f.season, p.category
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY season ORDER BY current_season_revenue DESC) AS INTEGER) AS seasonal_rank,
         CASE season WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 WHEN 'Winter' THEN 4 ELSE 5 END AS so
  FROM rev
),
prev AS (
  SELECT *, lag(seasonal_rank) OVER (PARTITION BY category ORDER BY so, season) AS pr,
            lag(current_season_revenue) OVER (PARTITION BY category ORDER BY so, season) AS pv
  FROM ranked
)
SELECT season, category, current_season_revenue, seasonal_rank,
       coalesce(CAST(pr AS VARCHAR), 'N/A (First Season)') AS previous_season_rank,
       CASE WHEN pr IS NULL THEN 'N/A' WHEN seasonal_rank < pr THEN 'Rank Up (Growth Trend)'
            WHEN seasonal_rank > pr THEN 'Rank Down (Decline Trend)' ELSE 'Neutral' END AS rank_momentum,
       CAST(current_season_revenue - coalesce(pv, current_season_revenue) AS DECIMAL(21,2)) AS revenue_variance
FROM prev
