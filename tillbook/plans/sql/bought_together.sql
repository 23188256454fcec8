
, bought AS (SELECT DISTINCT order_id, product_id FROM lines),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
sizes AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id)
SELECT p.product_id, p.partner_id,
  CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY orders_together DESC, p.partner_id) AS INTEGER) AS partner_rank, orders_together,
  orders_together / a.orders AS confidence,
  orders_together * (SELECT count(DISTINCT order_id) FROM bought) / (a.orders * b.orders) AS lift
FROM pairs p JOIN sizes a ON a.product_id = p.product_id JOIN sizes b ON b.product_id = p.partner_id
QUALIFY partner_rank <= 10
