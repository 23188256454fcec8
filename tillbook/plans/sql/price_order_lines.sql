SELECT row_id, order_id, product_id, qty, unit_price, tax_rate FROM priced
