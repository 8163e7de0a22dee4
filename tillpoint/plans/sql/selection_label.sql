SELECT f.season,
       'Executive Financial Summary - ' || CASE WHEN count(DISTINCT c.gender) = 1 THEN max(c.gender) ELSE '' END
         || ' | Season: ' || CASE WHEN count(DISTINCT f.season) = 1 THEN max(f.season) ELSE '' END AS title
FROM fact_purchases f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE c.gender = 'Female'
GROUP BY f.season
