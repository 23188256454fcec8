SELECT 100000 + row_number() OVER (ORDER BY category_name) AS category_id, category_name,
  CAST(NULL AS BIGINT) AS parent_category_id, CAST(NULL AS DECIMAL(6,3)) AS default_margin_pct
FROM (SELECT DISTINCT nullif(regexp_replace(category_name, '^\s+|\s+$', '', 'g'), '') AS category_name FROM product_feed)
WHERE category_name IS NOT NULL
