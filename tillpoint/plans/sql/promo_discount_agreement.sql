SELECT count(*) FILTER (WHERE NOT coalesce(discount_applied = promo_code_used, FALSE)) = 0 AS all_equal,
       CAST(count(*) FILTER (WHERE NOT coalesce(discount_applied = promo_code_used, FALSE)) AS BIGINT) AS mismatches
FROM purchase_records
