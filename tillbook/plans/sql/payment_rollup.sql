SELECT external_order_ref,
  CAST(coalesce(sum(CASE WHEN payment_status = 'CAPTURED' THEN amount END), 0) AS DECIMAL(18,4)) AS captured_amount,
  coalesce(bool_or(payment_status = 'CAPTURED'), false) AS is_paid,
  max(event_at) AS last_payment_at, CAST(count(*) AS BIGINT) AS attempts
FROM (SELECT DISTINCT * FROM order_events) WHERE event_type = 'PAYMENT'
GROUP BY external_order_ref
