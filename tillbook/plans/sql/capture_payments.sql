-- include: events_fragment
SELECT order_id, paid_amount, payment_count, status FROM captured
