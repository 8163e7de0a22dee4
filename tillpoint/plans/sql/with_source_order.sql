SELECT source_file, CAST(line_number AS BIGINT) AS line_number,
       CAST(row_number() OVER (ORDER BY source_file, line_number) AS BIGINT) AS src_row
FROM purchase_records
