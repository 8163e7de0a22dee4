WITH w AS (
  SELECT purchase_id, season,
         count(*) OVER (ORDER BY purchase_id RANGE BETWEEN 100 PRECEDING AND CURRENT ROW) AS window_rows,
         sum(purchase_amount) OVER (ORDER BY purchase_id RANGE BETWEEN 100 PRECEDING AND CURRENT ROW) AS s
  FROM fact_purchases
)
SELECT purchase_id, CAST(window_rows AS BIGINT) AS window_rows, CAST(s AS DOUBLE) / CAST(window_rows AS DOUBLE) AS moving_aov
FROM w WHERE season = 'Summer'
