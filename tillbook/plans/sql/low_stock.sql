SELECT s.warehouse_id, s.product_id, p.sku, p.product_name, CAST(NULL AS VARCHAR) AS supplier_name,
  s.qty_on_hand - s.qty_allocated AS qty_available, s.qty_on_order AS on_order
FROM stock_levels s JOIN product_master p USING (product_id)
WHERE s.qty_on_hand - s.qty_allocated + s.qty_on_order <= coalesce(s.reorder_point, 10)
