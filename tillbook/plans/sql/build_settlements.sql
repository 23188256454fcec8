SELECT CAST(event_at AS DATE) AS settlement_date, payment_method, CAST(sum(amount) AS DECIMAL(18,4)) AS gross_amount,
  CAST(sum(amount) * 0 AS DECIMAL(18,4)) AS fee_amount, CAST(sum(amount) AS DECIMAL(18,4)) AS net_amount, 'OPEN' AS status
FROM (SELECT DISTINCT * FROM order_events)
WHERE event_type = 'PAYMENT' AND payment_status IN ('CAPTURED', 'REFUNDED')
GROUP BY ALL
