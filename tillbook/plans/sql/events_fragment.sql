-- Continues the common table expressions of order_facts.sql with the order lifecycle:
-- distinct events, captured payments converted to the order currency, shipments.
, ev AS (SELECT DISTINCT * FROM order_events),
pay AS (
  SELECT o.order_id, e.event_id, e.amount, e.currency_code AS from_c, o.currency_code AS to_c,
         CAST(e.event_at AS DATE) AS on_date
  FROM ev e JOIN orders_fact o USING (external_order_ref)
  WHERE e.event_type = 'PAYMENT' AND e.payment_status = 'CAPTURED' AND e.amount IS NOT NULL
),
pay_req AS (SELECT DISTINCT from_c, to_c, on_date FROM pay WHERE from_c IS NOT NULL),
pay_direct AS (
  SELECT q.from_c, q.to_c, q.on_date, r.rate FROM pay_req q ASOF JOIN merged_rates r
    ON r.from_currency = q.from_c AND r.to_currency = q.to_c AND q.on_date >= r.rate_date
),
pay_inverse AS (
  SELECT q.from_c, q.to_c, q.on_date,
    CASE WHEN r.rate = 0 THEN NULL ELSE
      CAST(CAST((2 * CAST(1000000000000000000 AS HUGEINT) + CAST(r.rate * 100000000 AS HUGEINT))
               // (2 * CAST(r.rate * 100000000 AS HUGEINT)) AS DECIMAL(20,0)) * CAST(0.0000000001 AS DECIMAL(11,10))
           AS DECIMAL(19,10)) END AS rate
  FROM pay_req q ASOF JOIN merged_rates r
    ON r.from_currency = q.to_c AND r.to_currency = q.from_c AND q.on_date >= r.rate_date
),
pay_conv AS (
  SELECT p.order_id, round(p.amount * CASE WHEN p.from_c = p.to_c THEN 1 WHEN d.rate IS NOT NULL THEN d.rate
                                           WHEN i.rate IS NOT NULL THEN i.rate ELSE 1 END, 4) AS amt
  FROM pay p LEFT JOIN pay_direct d USING (from_c, to_c, on_date) LEFT JOIN pay_inverse i USING (from_c, to_c, on_date)
),
captured AS (
  SELECT o.order_id, CAST(coalesce(sum(c.amt), 0) AS DECIMAL(18,4)) AS paid_amount,
    CAST(count(c.amt) AS BIGINT) AS payment_count,
    CASE WHEN coalesce(sum(c.amt), 0) >= o.grand_total THEN 'PAID' ELSE 'CONFIRMED' END AS status
  FROM orders_fact o LEFT JOIN pay_conv c USING (order_id) GROUP BY o.order_id, o.grand_total
),
ship_at AS (
  SELECT o.order_id, min(e.event_at) AS shipped_at FROM ev e JOIN orders_fact o USING (external_order_ref)
  WHERE e.event_type = 'SHIPMENT' GROUP BY o.order_id
),
shipped_lines AS (
  SELECT l.order_id, l.line_no, l.product_id, l.qty AS qty_shipped, s.shipped_at
  FROM fact_lines l JOIN ship_at s USING (order_id) JOIN captured c USING (order_id) WHERE c.status = 'PAID'
)
