SELECT p.event_id, p.currency_code, p.amount,
  CAST(round(p.amount * CASE WHEN p.currency_code = 'USD' THEN 1 WHEN d.rate IS NOT NULL THEN d.rate
                             WHEN i.rate IS NOT NULL THEN i.rate ELSE 1 END, 4) AS DECIMAL(18,4)) AS usd_amount,
  (coalesce(p.currency_code, '') <> 'USD' AND d.rate IS NULL AND i.rate IS NULL) AS rate_missing
FROM (SELECT DISTINCT event_id, currency_code, amount, CAST(event_at AS DATE) AS on_date FROM order_events
      WHERE event_type = 'PAYMENT') p
LEFT JOIN (SELECT q.*, r.rate FROM (SELECT DISTINCT currency_code, CAST(event_at AS DATE) AS on_date FROM order_events
           WHERE event_type = 'PAYMENT') q ASOF JOIN merged_rates r
           ON r.from_currency = q.currency_code AND r.to_currency = 'USD' AND q.on_date >= r.rate_date) d
  USING (currency_code, on_date)
LEFT JOIN (SELECT q.*, CASE WHEN r.rate = 0 THEN NULL ELSE CAST(CAST((2 * CAST(1000000000000000000 AS HUGEINT) + CAST(r.rate * 100000000 AS HUGEINT))
                  // (2 * CAST(r.rate * 100000000 AS HUGEINT)) AS DECIMAL(20,0)) * CAST(0.0000000001 AS DECIMAL(11,10))
                  AS DECIMAL(19,10)) END AS rate
           FROM (SELECT DISTINCT currency_code, CAST(event_at AS DATE) AS on_date FROM order_events
                 WHERE event_type = 'PAYMENT') q ASOF JOIN merged_rates r
           ON r.from_currency = 'USD' AND r.to_currency = q.currency_code AND q.on_date >= r.rate_date) i
  USING (currency_code, on_date)
