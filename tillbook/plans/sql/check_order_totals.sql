SELECT o.order_id, o.subtotal, CAST(coalesce(s.ls, 0) AS DECIMAL(18,4)) AS line_subtotal, o.tax_total,
  CAST(coalesce(s.lt, 0) AS DECIMAL(18,4)) AS line_tax
FROM orders_fact o
LEFT JOIN (SELECT order_id, sum(unit_price * qty) AS ls, sum(line_tax) AS lt FROM fact_lines GROUP BY order_id) s USING (order_id)
WHERE abs(o.subtotal - coalesce(s.ls, 0)) > 0.005 OR abs(o.tax_total - coalesce(s.lt, 0)) > 0.005
