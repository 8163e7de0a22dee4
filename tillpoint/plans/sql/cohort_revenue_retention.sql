WITH l AS (
  SELECT customer_id, date_trunc('month', CAST(split_part(source_file, '/', 2) AS DATE)) AS month, source_file, line_number,
         min(CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2))) AS purchase_amount
  FROM purchase_records WHERE customer_id IS NOT NULL AND customer_id <> 100000
  GROUP BY ALL
),
a AS (SELECT customer_id, month, count(*) AS lines, sum(purchase_amount) AS revenue FROM l GROUP BY customer_id, month),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM a),
cells AS (
  SELECT cohort_month,
         CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since_first,
         count(*) AS active_customers, sum(lines) AS lines, sum(revenue) AS revenue
  FROM c GROUP BY ALL
),
sized AS (
  SELECT *, max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM cells
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, months_since_first, CAST(cohort_customers AS BIGINT) AS cohort_customers,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(active_customers AS DOUBLE) / CAST(cohort_customers AS DOUBLE) AS retention_rate,
       CAST(lines AS BIGINT) AS lines, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM sized
