SELECT coalesce(e.d, s.d) AS recon_date, CASE WHEN e.d IS NOT NULL THEN e.m ELSE s.m END AS payment_method,
  CAST(coalesce(e.x, 0) AS DECIMAL(18,4)) AS expected_amount, CAST(coalesce(s.x, 0) AS DECIMAL(18,4)) AS settled_amount,
  CAST(coalesce(s.x, 0) - coalesce(e.x, 0) AS DECIMAL(18,4)) AS variance,
  CASE WHEN abs(coalesce(s.x, 0) - coalesce(e.x, 0)) <= 0.01 THEN 'MATCHED' ELSE 'UNMATCHED' END AS status
FROM (SELECT CAST(event_at AS DATE) AS d, payment_method AS m, sum(amount) AS x FROM (SELECT DISTINCT * FROM order_events)
      WHERE event_type = 'PAYMENT' AND payment_status = 'CAPTURED' GROUP BY ALL) e
FULL OUTER JOIN
     (SELECT CAST(event_at AS DATE) AS d, payment_method AS m, sum(amount) AS x FROM (SELECT DISTINCT * FROM order_events)
      WHERE event_type = 'PAYMENT' AND payment_status IN ('CAPTURED', 'REFUNDED') GROUP BY ALL) s
  ON e.d IS NOT DISTINCT FROM s.d AND e.m IS NOT DISTINCT FROM s.m
