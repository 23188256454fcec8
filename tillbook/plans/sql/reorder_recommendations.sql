SELECT s.warehouse_id, p.supplier_id, s.product_id, CAST(coalesce(s.reorder_qty, 50) AS INTEGER) AS recommended_order_qty,
  p.unit_cost, CAST(coalesce(s.reorder_qty, 50) * coalesce(p.unit_cost, 0) AS DECIMAL(18,4)) AS estimated_cost
FROM stock_levels s JOIN product_master p USING (product_id)
WHERE p.status = 'ACTIVE' AND p.supplier_id IS NOT NULL
  AND s.qty_on_hand - s.qty_allocated + s.qty_on_order <= coalesce(s.reorder_point, 10)
