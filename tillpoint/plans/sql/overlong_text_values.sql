SELECT 'item_purchased' AS column_name, item_purchased AS value, CAST(length(item_purchased) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(item_purchased) > 100 GROUP BY item_purchased
UNION ALL
SELECT 'category' AS column_name, category AS value, CAST(length(category) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(category) > 100 GROUP BY category
UNION ALL
SELECT 'location' AS column_name, location AS value, CAST(length(location) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(location) > 100 GROUP BY location
UNION ALL
SELECT 'shipping_type' AS column_name, shipping_type AS value, CAST(length(shipping_type) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(shipping_type) > 100 GROUP BY shipping_type
UNION ALL
SELECT 'payment_method' AS column_name, payment_method AS value, CAST(length(payment_method) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(payment_method) > 100 GROUP BY payment_method
UNION ALL
SELECT 'color' AS column_name, color AS value, CAST(length(color) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(color) > 50 GROUP BY color
UNION ALL
SELECT 'gender' AS column_name, gender AS value, CAST(length(gender) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(gender) > 20 GROUP BY gender
UNION ALL
SELECT 'season' AS column_name, season AS value, CAST(length(season) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(season) > 20 GROUP BY season
UNION ALL
SELECT 'size' AS column_name, size AS value, CAST(length(size) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count FROM purchase_records WHERE length(size) > 10 GROUP BY size
