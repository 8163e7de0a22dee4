SELECT customer_id, timezone('UTC', landed_at) AS first_landed_at, source_file AS first_source_file,
       CAST(line_number AS BIGINT) AS first_line_number
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, source_file, line_number) AS rn FROM purchase_records
) WHERE rn = 1
