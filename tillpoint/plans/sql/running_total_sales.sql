SELECT purchase_id,
       CAST(sum(purchase_amount) OVER (ORDER BY purchase_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2))
         AS running_total
FROM fact_purchases WHERE season = 'Summer'
