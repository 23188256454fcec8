SELECT order_id, CAST(sum(gross - share) AS DECIMAL(18,4)) AS subtotal, CAST(sum(share) AS DECIMAL(18,4)) AS header_discount_share,
  CAST(sum(round((gross - share) * tax_rate, 4)) AS DECIMAL(18,4)) AS tax_total,
  CAST(sum(gross - share) + sum(round((gross - share) * tax_rate, 4)) + any_value(shipping_total) AS DECIMAL(18,4)) AS grand_total
FROM (
  SELECT l.order_id, l.tax_rate, o.shipping_total, l.unit_price * l.qty AS gross,
    CASE WHEN o.subtotal = 0 THEN CAST(0 AS DECIMAL(18,4)) ELSE
      CAST(CAST((2 * CAST(o.discount_total * 10000 AS HUGEINT) * CAST(l.unit_price * l.qty * 10000 AS HUGEINT)
                 + CAST(o.subtotal * 10000 AS HUGEINT)) // (2 * CAST(o.subtotal * 10000 AS HUGEINT)) AS DECIMAL(18,0))
           * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS share
  FROM lines l JOIN orders_fact o USING (order_id)
) GROUP BY order_id
