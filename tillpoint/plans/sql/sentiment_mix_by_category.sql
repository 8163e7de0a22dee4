WITH g AS (
  SELECT p.category,
         count(*) AS orders,
         count(*) FILTER (WHERE f.sentiment_class = 'Detractor') AS detractors,
         count(*) FILTER (WHERE f.sentiment_class = 'Passive') AS passives,
         count(*) FILTER (WHERE f.sentiment_class = 'Promoter') AS promoters,
         sum(f.review_rating) AS rating_sum,
         count(f.review_rating) AS rated,
         count(*) FILTER (WHERE f.review_rating_imputed) AS imputed
  FROM fact_purchases f LEFT JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY p.category
)
SELECT category,
       CAST(orders AS BIGINT) AS orders,
       CAST(detractors AS BIGINT) AS detractors,
       CAST(passives AS BIGINT) AS passives,
       CAST(promoters AS BIGINT) AS promoters,
       coalesce(CAST(promoters AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0), 0.0) AS promoter_share,
       coalesce(CAST(detractors AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0), 0.0) AS detractor_share,
       (coalesce(CAST(promoters AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0), 0.0)
        - coalesce(CAST(detractors AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0), 0.0)) * 100.0 AS net_sentiment_points,
       CAST(rating_sum AS DOUBLE) / nullif(CAST(rated AS DOUBLE), 0) AS average_rating,
       coalesce(CAST(imputed AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0), 0.0) AS imputed_rating_share
FROM g
