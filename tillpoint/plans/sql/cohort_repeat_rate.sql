WITH c AS (
  SELECT customer_id, min(date_trunc('month', CAST(split_part(source_file, '/', 2) AS DATE))) AS cohort_month,
         max(date_trunc('month', CAST(split_part(source_file, '/', 2) AS DATE))) AS last_month
  FROM purchase_records WHERE customer_id IS NOT NULL AND customer_id <> 100000 GROUP BY customer_id
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE last_month > cohort_month) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE last_month > cohort_month) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM c GROUP BY cohort_month
