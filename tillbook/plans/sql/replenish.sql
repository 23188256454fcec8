SELECT s.warehouse_id, p.supplier_id, count(*) AS line_count, CAST(sum(coalesce(s.reorder_qty, 50)) AS BIGINT) AS total_qty,
  CAST(sum(coalesce(s.reorder_qty, 50) * coalesce(p.unit_cost, 0)) AS DECIMAL(18,4)) AS total_cost,
  'DRAFT' AS status, DATE '2026-01-01' AS order_date, DATE '2026-01-08' AS expected_date
FROM stock_levels s JOIN product_master p USING (product_id)
WHERE p.status = 'ACTIVE' AND p.supplier_id IS NOT NULL
  AND s.qty_on_hand - s.qty_allocated + s.qty_on_order <= coalesce(s.reorder_point, 10)
GROUP BY ALL
