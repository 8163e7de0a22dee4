SELECT frequency_of_purchases AS label, CAST(count(*) AS BIGINT) AS row_count
FROM purchase_records
WHERE frequency_of_purchases IS NULL
   OR frequency_of_purchases NOT IN ('Weekly', 'Bi-Weekly', 'Fortnightly', 'Monthly', 'Quarterly', 'Every 3 Months', 'Annually')
GROUP BY frequency_of_purchases
