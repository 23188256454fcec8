SELECT order_id, order_no, external_order_ref, customer_id, order_date, status, currency_code, promotion_id, subtotal,
       discount_total, tax_total, shipping_total, grand_total, warehouse_id, source_system, promo_reject_reason
FROM orders_fact
