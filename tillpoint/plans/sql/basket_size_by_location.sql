WITH typed AS (
  SELECT source_file, CAST(line_number AS BIGINT) AS line_number, customer_id,
         CASE WHEN location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE location END AS location,
         CAST(ROUND(purchase_amount_usd, 2) AS DECIMAL(10,2)) AS purchase_amount
  FROM purchase_records
  WHERE customer_id IS NOT NULL AND customer_id <> 100000
),
lines AS (
  SELECT location, customer_id, CAST(split_part(source_file, '/', 2) AS DATE) AS business_date, source_file, line_number,
         min(purchase_amount) AS purchase_amount
  FROM typed GROUP BY ALL
),
visits AS (
  SELECT location, customer_id, business_date, count(*) AS lines, sum(purchase_amount) AS basket_value
  FROM lines GROUP BY location, customer_id, business_date
)
SELECT location, CAST(count(*) AS BIGINT) AS visits, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(basket_value) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(lines) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_lines_per_visit,
       CAST(sum(basket_value) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_basket_value,
       CAST(max(lines) AS BIGINT) AS max_lines_per_visit,
       CAST(count(*) FILTER (WHERE lines > 1) AS BIGINT) AS multi_line_visits,
       CAST(count(*) FILTER (WHERE lines > 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS multi_line_share
FROM visits GROUP BY location
