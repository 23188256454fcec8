SELECT external_order_ref, order_id, order_no FROM headers
