SELECT external_order_ref, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS total_qty,
  CAST(sum(coalesce(qty, 0) * coalesce(CAST(round(unit_price * 100, 0) AS BIGINT), 0)) AS BIGINT) AS gross_minor,
  CAST(CAST(sum(coalesce(qty, 0) * coalesce(CAST(round(unit_price * 100, 0) AS BIGINT), 0)) AS DECIMAL(18,0))
    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS gross_major,
  CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT sku) AS BIGINT) AS distinct_skus
FROM staged WHERE external_order_ref IS NOT NULL GROUP BY external_order_ref
