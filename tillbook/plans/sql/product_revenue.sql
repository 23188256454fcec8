SELECT l.product_id, p.product_name, p.category_id, CAST(sum(l.unit_price * l.qty - l.line_discount) AS DECIMAL(18,4)) AS net_revenue,
  CAST(sum(l.qty) AS BIGINT) AS units_sold, min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date
FROM fact_lines l LEFT JOIN product_master p USING (product_id)
GROUP BY l.product_id, p.product_name, p.category_id
