WITH edges AS (
  SELECT quantile_cont(age, 0.0) AS q0, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS q2,
         quantile_cont(age, 0.75) AS q3, quantile_cont(age, 1.0) AS q4
  FROM dim_customers
)
SELECT customer_id, age, CAST(q1 AS DOUBLE) AS q1, CAST(q2 AS DOUBLE) AS q2, CAST(q3 AS DOUBLE) AS q3,
       CASE WHEN age IS NULL THEN NULL
            WHEN age >= q0 AND age <= q1 THEN 'Young Adult'
            WHEN age >= q0 AND age <= q2 THEN 'Adult'
            WHEN age >= q0 AND age <= q3 THEN 'Middle-aged'
            WHEN age >= q0 AND age <= q4 THEN 'Senior' END AS age_group_q
FROM dim_customers, edges
