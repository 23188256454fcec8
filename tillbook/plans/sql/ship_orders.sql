-- include: events_fragment
SELECT order_id, line_no, product_id, qty_shipped, shipped_at FROM shipped_lines
