-- Continues order_facts.sql with the daily sales summary.
, daily AS (
SELECT summary_date, warehouse_id, category_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(sum(qty) AS BIGINT) AS units_sold, CAST(sum(gross) AS DECIMAL(18,4)) AS gross_revenue,
  CAST(sum(share) AS DECIMAL(18,4)) AS discount_total, CAST(sum(gross) - sum(share) AS DECIMAL(18,4)) AS net_revenue,
  CAST(sum(gross) - sum(share) - sum(cost) AS DECIMAL(18,4)) AS est_margin
FROM (
  SELECT o.order_date AS summary_date, o.warehouse_id, coalesce(l.category_id, 0) AS category_id, l.order_id, l.qty,
    l.unit_price * l.qty AS gross,
    CASE WHEN o.subtotal = 0 THEN CAST(0 AS DECIMAL(18,4)) ELSE
      CAST(CAST((2 * CAST(o.discount_total * 10000 AS HUGEINT) * CAST(l.unit_price * l.qty * 10000 AS HUGEINT)
                 + CAST(o.subtotal * 10000 AS HUGEINT)) // (2 * CAST(o.subtotal * 10000 AS HUGEINT)) AS DECIMAL(18,0))
           * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS share,
    l.qty * coalesce(l.unit_cost, 0) AS cost
  FROM lines l JOIN orders_fact o USING (order_id)
)
GROUP BY summary_date, warehouse_id, category_id
)
