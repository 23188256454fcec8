SELECT row_id, external_order_ref, customer_no, customer_id, sku, product_id, order_date, qty, unit_price, promo_code,
       currency_code, source_system, reject_reason
FROM validated
