WITH files AS (
  SELECT source_file, CAST(split_part(source_file, '/', 2) AS DATE) AS business_date,
         timezone('UTC', min(landed_at)) AS landed_at, count(*) AS row_count
  FROM purchase_records GROUP BY source_file
),
d AS (
  SELECT *, CAST(floor((epoch_us(landed_at) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000.0) AS BIGINT) AS delay_hours
  FROM files
)
SELECT source_file, business_date, landed_at, delay_hours, CAST(row_count AS BIGINT) AS row_count FROM d WHERE delay_hours >= 48
