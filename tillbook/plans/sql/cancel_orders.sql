-- include: events_fragment
SELECT c.order_id,
  CASE WHEN s.order_id IS NULL THEN 'CANCELLED' ELSE 'REJECTED' END AS outcome,
  CASE WHEN s.order_id IS NULL THEN NULL ELSE 'already shipped' END AS reason,
  CAST(CASE WHEN s.order_id IS NULL THEN coalesce(cp.paid_amount, 0) ELSE 0 END AS DECIMAL(18,4)) AS refunded_amount
FROM (SELECT DISTINCT o.order_id FROM ev e JOIN orders_fact o USING (external_order_ref) WHERE e.event_type = 'CANCEL') c
LEFT JOIN (SELECT DISTINCT order_id FROM shipped_lines) s USING (order_id)
LEFT JOIN captured cp USING (order_id)
