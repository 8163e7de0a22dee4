SELECT customer_id, source_file, CAST(line_number AS BIGINT) AS line_number,
       purchase_amount_usd AS purchase_amount, item_purchased
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_number) AS rn FROM purchase_records
) WHERE rn = 1
