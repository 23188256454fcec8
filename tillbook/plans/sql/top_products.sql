SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, product_id) AS INTEGER) AS rank, product_id, net_revenue, units_sold
FROM (
  SELECT product_id, CAST(sum(unit_price * qty - line_discount) AS DECIMAL(18,4)) AS net_revenue, CAST(sum(qty) AS BIGINT) AS units_sold
  FROM fact_lines WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY product_id
) QUALIFY rank <= 20
