
, items AS (
  SELECT order_id, potion_sku, CASE WHEN regexp_full_match(trim(quantity), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(round(CAST(trim(quantity) AS DECIMAL(28,6)), 0) AS BIGINT) ELSE 0 END AS quantity,
    CASE WHEN regexp_full_match(trim(unit_price_copper), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(round(CAST(trim(unit_price_copper) AS DECIMAL(28,6)), 0) AS BIGINT) ELSE 0 END AS price
  FROM shop_records WHERE record_type = 'ITEM'
),
paid AS (
  SELECT order_id, sum(CASE WHEN regexp_full_match(trim(amount_copper), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(round(CAST(trim(amount_copper) AS DECIMAL(28,6)), 0) AS BIGINT) ELSE 0 END) AS paid
  FROM shop_records WHERE record_type = 'PAYMENT' AND lower(trim(status)) = 'success' GROUP BY order_id
),
tiers AS (
  SELECT customer_id, lower(trim(tier)) AS guild_tier FROM shop_records WHERE record_type = 'MEMBERSHIP'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY TRY_CAST(left(trim(valid_to), 10) AS DATE) DESC NULLS FIRST,
    TRY_CAST(left(trim(valid_from), 10) AS DATE) DESC NULLS FIRST, record_id DESC) = 1
),
shop_orders AS (
  SELECT o.record_id AS order_id, strftime(TRY_CAST(left(trim(o.ordered_at), 10) AS DATE), '%Y-%m-%d') AS ordered_date, lower(trim(o.status)) AS order_status,
    lower(trim(o.channel)) AS order_channel, t.guild_tier,
    CASE WHEN upper(trim(c.home_region)) = 'NR' THEN 'Northern Reaches' ELSE array_to_string(list_transform(string_split(lower(trim(c.home_region)), ' '), lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(p[1]) || p[2:]), '-')), ' ') END AS home_region,
    array_to_string(list_transform(string_split(lower(trim(c.favored_discipline)), ' '), lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(p[1]) || p[2:]), '-')), ' ') AS favored_discipline,
    array_to_string(list_transform(string_split(lower(trim(s.region)), ' '), lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(p[1]) || p[2:]), '-')), ' ') AS shop_region,
    CASE WHEN p.order_id IS NOT NULL THEN 'paid' WHEN lower(trim(o.status)) IN ('cancelled', 'canceled') THEN 'cancelled' ELSE 'unpaid' END
      AS payment_state,
    CASE WHEN regexp_full_match(trim(o.discount_copper), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(round(CAST(trim(o.discount_copper) AS DECIMAL(28,6)), 0) AS BIGINT) ELSE 0 END AS discount,
    coalesce(p.paid, 0) AS paid
  FROM shop_records o LEFT JOIN paid p ON p.order_id = o.record_id
  LEFT JOIN (SELECT * FROM shop_records WHERE record_type = 'CUSTOMER') c ON c.record_id = o.customer_id
  LEFT JOIN (SELECT * FROM shop_records WHERE record_type = 'SHOP') s ON s.record_id = o.shop_id
  LEFT JOIN tiers t ON t.customer_id = o.customer_id
  WHERE o.record_type = 'ORDER'
),
valued AS (
  SELECT 'ordered_date' AS dimension, ordered_date AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'order_status' AS dimension, order_status AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'order_channel' AS dimension, order_channel AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'guild_tier' AS dimension, guild_tier AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'home_region' AS dimension, home_region AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'favored_discipline' AS dimension, favored_discipline AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'shop_region' AS dimension, shop_region AS value, order_id, discount, paid FROM shop_orders
  UNION ALL
  SELECT 'payment_state' AS dimension, payment_state AS value, order_id, discount, paid FROM shop_orders
),
sold AS (
  SELECT dimension, value, sum(quantity) AS quantity, sum(quantity * price) AS gross, count(DISTINCT potion_sku) AS potions
  FROM valued JOIN items USING (order_id) GROUP BY ALL
)
SELECT v.dimension, v.value, count(*) AS order_count, CAST(coalesce(any_value(s.quantity), 0) AS BIGINT) AS item_quantity,
  CAST(coalesce(any_value(s.gross), 0) * 0.01 AS DECIMAL(18,2)) AS gross_gold, CAST(sum(v.discount) * 0.01 AS DECIMAL(18,2)) AS discount_gold,
  CAST((coalesce(any_value(s.gross), 0)
        - coalesce(sum(v.discount) FILTER (v.order_id IN (SELECT order_id FROM items)), 0)) * 0.01 AS DECIMAL(18,2)) AS net_gold,
  CAST(sum(v.paid) * 0.01 AS DECIMAL(18,2)) AS paid_gold, coalesce(any_value(s.potions), 0) AS distinct_potions
FROM valued v LEFT JOIN sold s ON s.dimension = v.dimension AND s.value IS NOT DISTINCT FROM v.value
GROUP BY v.dimension, v.value
