SELECT 100000 + row_number() OVER (ORDER BY supplier_name) AS supplier_id, supplier_name, true AS is_active,
  7 AS lead_time_days, CAST(NULL AS VARCHAR) AS country_code
FROM (SELECT DISTINCT nullif(regexp_replace(supplier_name, '^\s+|\s+$', '', 'g'), '') AS supplier_name FROM product_feed)
WHERE supplier_name IS NOT NULL
