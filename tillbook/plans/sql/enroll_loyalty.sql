SELECT row_number() OVER () AS loyalty_account_id, customer_id, 'BRONZE' AS tier,
  CAST(0 AS BIGINT) AS points_balance, CAST(0 AS BIGINT) AS lifetime_points
FROM (SELECT DISTINCT customer_id FROM orders_fact WHERE subtotal - discount_total >= 1)
