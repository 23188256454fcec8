, feed AS (
  SELECT nullif(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '') AS sku,
    nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') AS product_name,
    nullif(regexp_replace(category_name, '^\s+|\s+$', '', 'g'), '') AS category_name,
    nullif(regexp_replace(supplier_name, '^\s+|\s+$', '', 'g'), '') AS supplier_name,
    CASE WHEN regexp_full_match(nullif(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN try_cast(nullif(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(18,4)) END AS unit_cost,
    CASE WHEN regexp_full_match(nullif(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN try_cast(nullif(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(18,4)) END AS list_price,
    row_number() OVER (PARTITION BY nullif(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '') ORDER BY sku, product_name NULLS FIRST) AS nth
  FROM product_feed
)
SELECT CAST(NULL AS BIGINT) AS product_id, sku, product_name, category_name, supplier_name, unit_cost, list_price, 'ACTIVE' AS status
FROM feed WHERE nth = 1 AND sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_master)
