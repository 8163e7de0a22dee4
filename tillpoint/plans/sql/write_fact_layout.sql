SELECT season, CAST(count(*) AS BIGINT) AS rows_written, CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS total_amount
FROM fact_purchases GROUP BY season
