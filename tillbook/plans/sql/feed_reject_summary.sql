SELECT CAST(loaded_at AS DATE) AS load_date,
  CASE WHEN reject_reason LIKE 'unknown customer%' THEN 'unknown customer'
       WHEN reject_reason LIKE 'unknown sku%' THEN 'unknown sku' ELSE reject_reason END AS reason,
  CAST(count(*) AS BIGINT) AS lines
FROM validated WHERE reject_reason IS NOT NULL GROUP BY ALL
