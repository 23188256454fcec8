SELECT external_order_ref, customer_no, customer_id, order_date, currency_code, promo_code, source_system FROM accepted
