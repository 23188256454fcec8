SELECT coalesce(s.warehouse_id, m.warehouse_id) AS warehouse_id, coalesce(s.product_id, m.product_id) AS product_id,
  CAST(coalesce(s.qty_on_hand, 0) + coalesce(m.moved, 0) AS BIGINT) AS qty_on_hand,
  CAST(coalesce(s.qty_allocated, 0) AS BIGINT) AS qty_allocated, CAST(coalesce(s.qty_on_order, 0) AS BIGINT) AS qty_on_order,
  CAST(coalesce(m.val, 0) AS DECIMAL(18,4)) AS moved_value
FROM stock_levels s FULL OUTER JOIN (
  SELECT warehouse_id, product_id, sum(sq) AS moved, sum(sq * cost) AS val FROM (
    SELECT mv.warehouse_id, mv.product_id,
      CASE WHEN move_type IN ('RECEIPT', 'RETURN') THEN abs(qty) WHEN move_type = 'SHIP' THEN -abs(qty) ELSE qty END AS sq,
      coalesce(mv.unit_cost, p.unit_cost, 0) AS cost
    FROM stock_moves mv LEFT JOIN product_master p USING (product_id)
    WHERE move_type NOT IN ('COUNT', 'TRANSFER')
  ) GROUP BY ALL
) m ON s.warehouse_id = m.warehouse_id AND s.product_id = m.product_id
