WITH g AS (
  SELECT customer_id, count(*) AS row_count FROM purchase_records GROUP BY customer_id
),
dl AS (
  SELECT customer_id, count(*) AS distinct_lines
  FROM (SELECT DISTINCT customer_id, source_file, line_number FROM purchase_records) GROUP BY customer_id
),
fl AS (
  SELECT customer_id, source_file AS first_file, line_number AS first_line FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_number) AS rn FROM purchase_records
  ) WHERE rn = 1
)
SELECT g.customer_id, CAST(g.row_count AS BIGINT) AS row_count, CAST(dl.distinct_lines AS BIGINT) AS distinct_lines,
       CAST(g.row_count - 1 AS BIGINT) AS extra_rows, fl.first_file, CAST(fl.first_line AS BIGINT) AS first_line
FROM g
JOIN dl ON g.customer_id IS NOT DISTINCT FROM dl.customer_id
JOIN fl ON g.customer_id IS NOT DISTINCT FROM fl.customer_id
WHERE g.row_count > 1
