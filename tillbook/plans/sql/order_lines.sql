SELECT order_line_id, order_id, line_no, product_id, qty, unit_price, line_discount, tax_rate, line_tax, line_total
FROM lines
