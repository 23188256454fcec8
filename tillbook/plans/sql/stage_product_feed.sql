SELECT row_number() OVER (ORDER BY sku NULLS FIRST, product_name NULLS FIRST) AS row_id,
  nullif(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '') AS sku,
  nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') AS product_name,
  nullif(regexp_replace(category_name, '^\s+|\s+$', '', 'g'), '') AS category_name,
  nullif(regexp_replace(supplier_name, '^\s+|\s+$', '', 'g'), '') AS supplier_name,
  CASE WHEN regexp_full_match(nullif(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN try_cast(nullif(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(18,4)) END AS unit_cost,
  CASE WHEN regexp_full_match(nullif(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN try_cast(nullif(regexp_replace(list_price, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(18,4)) END AS list_price
FROM product_feed
