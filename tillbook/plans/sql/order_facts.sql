-- Reference SQL (DuckDB dialect) for the order import chain, written
-- independently of the Spark operators so tests can compare the two.
-- Views over the landed tables carry the table names. Each query file
-- appends its final SELECT to these definitions. Rounding of quotients is
-- done in scaled integers, half up, because DuckDB divides decimals into
-- doubles.
WITH
staged AS (
  SELECT
    row_number() OVER (ORDER BY external_order_ref NULLS FIRST, sku NULLS FIRST, qty NULLS FIRST,
                       unit_price_text NULLS FIRST) AS row_id,
    nullif(regexp_replace(external_order_ref, '^\s+|\s+$', '', 'g'), '') AS external_order_ref,
    nullif(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'), '') AS customer_no,
    CASE WHEN regexp_full_match(regexp_replace(order_date_text, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(regexp_replace(order_date_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS order_date,
    nullif(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '') AS sku,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
         THEN try_cast(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(regexp_replace(unit_price_text, '^\s+|\s+$', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(regexp_replace(unit_price_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS unit_price,
    nullif(regexp_replace(promo_code, '^\s+|\s+$', '', 'g'), '') AS promo_code,
    coalesce(nullif(regexp_replace(currency_code, '^\s+|\s+$', '', 'g'), ''), 'USD') AS currency_code,
    nullif(regexp_replace(source_system, '^\s+|\s+$', '', 'g'), '') AS source_system,
    loaded_at
  FROM order_feed
),
validated AS (
  SELECT s.*, c.customer_id, p.product_id, p.category_id, p.list_price, p.unit_cost,
    CASE WHEN s.customer_no IS NULL THEN 'missing customer no'
         WHEN c.customer_id IS NULL THEN 'unknown customer ' || s.customer_no
         WHEN p.product_id IS NULL THEN 'unknown sku ' || coalesce(s.sku, '(null)')
         WHEN s.qty IS NULL OR s.qty <= 0 THEN 'bad qty' END AS reject_reason
  FROM staged s
  LEFT JOIN (SELECT customer_no, customer_id FROM customer_master WHERE status = 'ACTIVE') c ON s.customer_no = c.customer_no
  LEFT JOIN (SELECT sku, product_id, category_id, list_price, unit_cost FROM product_master WHERE status = 'ACTIVE') p
    ON s.sku = p.sku
),
accepted AS (
  SELECT external_order_ref, max(customer_no) AS customer_no, max(customer_id) AS customer_id,
         coalesce(max(order_date), DATE '2026-01-01') AS order_date, max(currency_code) AS currency_code,
         max(promo_code) AS promo_code, max(source_system) AS source_system
  FROM validated WHERE external_order_ref IS NOT NULL
  GROUP BY external_order_ref HAVING count(reject_reason) = 0
),
ids AS (
  SELECT external_order_ref, 100000 + row_number() OVER (ORDER BY external_order_ref) AS order_id
  FROM accepted
),
headers AS (
  SELECT a.*, i.order_id, 'ORD-' || printf('%08d', i.order_id) AS order_no, cm.country_code AS customer_country
  FROM accepted a JOIN ids i USING (external_order_ref)
  LEFT JOIN customer_master cm ON cm.customer_id = a.customer_id
),
fx_staged AS (
  SELECT
    nullif(regexp_replace(from_currency, '^\s+|\s+$', '', 'g'), '') AS from_currency,
    nullif(regexp_replace(to_currency, '^\s+|\s+$', '', 'g'), '') AS to_currency,
    CASE WHEN regexp_full_match(regexp_replace(rate_date_text, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(regexp_replace(rate_date_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS rate_date,
    CASE WHEN regexp_full_match(regexp_replace(rate_text, '^\s+|\s+$', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(regexp_replace(rate_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,8)) END AS rate,
    loaded_at
  FROM fx_feed
),
fx_feed_best AS (
  SELECT from_currency, to_currency, rate_date, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency, rate_date
                                 ORDER BY loaded_at DESC, rate DESC) AS rn
    FROM fx_staged
    WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL AND rate_date IS NOT NULL AND rate IS NOT NULL
  ) WHERE rn = 1
),
merged_rates AS (
  SELECT from_currency, to_currency, rate_date, CAST(rate AS DECIMAL(18,8)) AS rate FROM fx_feed_best
  UNION ALL
  SELECT DISTINCT r.from_currency, r.to_currency, r.rate_date, CAST(r.rate AS DECIMAL(18,8)) FROM fx_rates r
  WHERE NOT EXISTS (SELECT 1 FROM fx_feed_best b WHERE b.from_currency = r.from_currency
                    AND b.to_currency = r.to_currency AND b.rate_date = r.rate_date)
),
rate_requests AS (
  SELECT DISTINCT currency_code AS from_currency, 'USD' AS to_currency, order_date AS on_date FROM headers
  UNION
  SELECT DISTINCT 'USD', currency_code, order_date FROM headers
),
direct_hits AS (
  SELECT q.from_currency, q.to_currency, q.on_date, r.rate
  FROM rate_requests q ASOF JOIN merged_rates r
    ON r.from_currency = q.from_currency AND r.to_currency = q.to_currency AND q.on_date >= r.rate_date
),
inverse_hits AS (
  SELECT q.from_currency, q.to_currency, q.on_date,
    CASE WHEN r.rate = 0 THEN NULL ELSE
      CAST(CAST((2 * CAST(1000000000000000000 AS HUGEINT) + CAST(r.rate * 100000000 AS HUGEINT))
               // (2 * CAST(r.rate * 100000000 AS HUGEINT)) AS DECIMAL(20,0)) * CAST(0.0000000001 AS DECIMAL(11,10))
           AS DECIMAL(19,10)) END AS rate
  FROM rate_requests q ASOF JOIN merged_rates r
    ON r.from_currency = q.to_currency AND r.to_currency = q.from_currency AND q.on_date >= r.rate_date
),
asof_rates AS (
  SELECT q.from_currency, q.to_currency, q.on_date,
    CAST(CASE WHEN q.from_currency = q.to_currency THEN 1
              WHEN d.on_date IS NOT NULL THEN d.rate
              WHEN i.rate IS NOT NULL THEN i.rate
              ELSE 1 END AS DECIMAL(19,10)) AS rate,
    (q.from_currency <> q.to_currency AND d.on_date IS NULL AND i.rate IS NULL) AS rate_missing
  FROM rate_requests q
  LEFT JOIN direct_hits d USING (from_currency, to_currency, on_date)
  LEFT JOIN inverse_hits i USING (from_currency, to_currency, on_date)
),
order_lines_in AS (
  SELECT v.row_id, h.order_id, v.product_id, v.qty, v.unit_price AS own_price, v.category_id, v.list_price,
         v.unit_cost, h.currency_code, h.order_date, h.customer_country
  FROM validated v JOIN headers h USING (external_order_ref)
),
list_hits AS (
  SELECT product_id, currency_code, order_date, unit_price FROM (
    SELECT k.product_id, k.currency_code, k.order_date, p.unit_price,
      row_number() OVER (PARTITION BY k.product_id, k.currency_code, k.order_date
                         ORDER BY p.effective_from DESC, p.price_list_id DESC, p.price_list_item_id DESC) AS rn
    FROM (SELECT DISTINCT product_id, currency_code, order_date FROM order_lines_in WHERE own_price IS NULL) k
    JOIN price_list_items p ON p.product_id = k.product_id AND p.currency_code = k.currency_code AND p.is_active
      AND p.effective_from <= k.order_date AND (p.effective_to IS NULL OR k.order_date <= p.effective_to)
  ) WHERE rn = 1
),
priced AS (
  SELECT l.row_id, l.order_id, l.product_id, l.qty,
    CAST(coalesce(l.own_price, lh.unit_price, round(l.list_price * ar.rate, 4)) AS DECIMAL(18,4)) AS unit_price,
    CAST(CASE WHEN l.customer_country IN ('GB', 'IE') AND l.category_id IN (12, 19) THEN 0
              WHEN l.customer_country IN ('GB', 'FR') THEN 0.20
              WHEN l.customer_country = 'IE' THEN 0.23
              WHEN l.customer_country = 'DE' THEN 0.19
              WHEN l.customer_country = 'CA' THEN 0.05
              ELSE 0 END AS DECIMAL(6,4)) AS tax_rate,
    l.category_id, l.unit_cost
  FROM order_lines_in l
  LEFT JOIN list_hits lh USING (product_id, currency_code, order_date)
  LEFT JOIN asof_rates ar ON ar.from_currency = 'USD' AND ar.to_currency = l.currency_code AND ar.on_date = l.order_date
),
grouped_lines AS (
  SELECT order_id, product_id, sum(qty) AS qty, arg_min(unit_price, row_id) AS unit_price,
         arg_min(tax_rate, row_id) AS tax_rate, min(row_id) AS first_row, any_value(category_id) AS category_id,
         any_value(unit_cost) AS unit_cost
  FROM priced GROUP BY order_id, product_id
),
lines AS (
  SELECT order_id * 1000 + line_no AS order_line_id, order_id, CAST(line_no AS INTEGER) AS line_no, product_id,
    CAST(qty AS INTEGER) AS qty, unit_price, CAST(0 AS DECIMAL(18,4)) AS line_discount, tax_rate,
    CAST(round(unit_price * qty * tax_rate, 4) AS DECIMAL(18,4)) AS line_tax,
    CAST(round(unit_price * qty * (1 + tax_rate), 4) AS DECIMAL(18,4)) AS line_total,
    category_id, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY first_row) AS line_no FROM grouped_lines)
),
line_subtotals AS (
  SELECT order_id, CAST(sum(unit_price * qty) AS DECIMAL(18,4)) AS subtotal,
         CAST(sum(line_tax) AS DECIMAL(18,4)) AS tax_total
  FROM lines GROUP BY order_id
),
promo_checks AS (
  SELECT h.order_id, h.external_order_ref, h.order_date, h.promo_code, p.promotion_id, ls.subtotal,
    CASE WHEN p.promotion_id IS NULL THEN 'Unknown promo code'
         WHEN NOT p.is_active THEN 'Promotion inactive'
         WHEN h.order_date < p.effective_from OR (p.effective_to IS NOT NULL AND h.order_date > p.effective_to)
           THEN 'Promotion not in effective window'
         WHEN p.min_spend IS NOT NULL AND ls.subtotal < p.min_spend THEN 'Subtotal below minimum spend'
         WHEN p.max_redemptions IS NOT NULL AND p.times_redeemed >= p.max_redemptions THEN 'Promotion fully redeemed'
    END AS invalid_reason
  FROM headers h LEFT JOIN line_subtotals ls USING (order_id)
  LEFT JOIN promotions p ON p.promo_code = h.promo_code
  WHERE h.promo_code IS NOT NULL
),
promo_discounts AS (
  SELECT c.order_id, c.external_order_ref, c.order_date, c.promotion_id, c.invalid_reason,
    CAST(least(
      CASE WHEN c.invalid_reason IS NOT NULL THEN 0
           WHEN p.promo_type = 'PCT' THEN coalesce(round(p.discount_pct * CAST(CASE WHEN p.category_id IS NOT NULL
                THEN coalesce((SELECT sum(l.unit_price * l.qty) FROM lines l
                               WHERE l.order_id = c.order_id AND l.category_id = p.category_id), 0)
                ELSE c.subtotal END AS DECIMAL(18,4)) * CAST(0.01 AS DECIMAL(3,2)), 4), 0)
           WHEN p.promo_type = 'AMOUNT' THEN coalesce(p.discount_amt, 0)
           ELSE 0 END,
      coalesce(c.subtotal, 0)) AS DECIMAL(18,4)) AS discount_total
  FROM promo_checks c LEFT JOIN promotions p USING (promotion_id)
),
unpriced_orders AS (SELECT DISTINCT order_id FROM priced WHERE unit_price IS NULL),
orders_fact AS (
  SELECT h.order_id, h.order_no, h.external_order_ref, h.customer_id, h.order_date, 'CONFIRMED' AS status,
    h.currency_code, d.promotion_id,
    coalesce(ls.subtotal, 0) AS subtotal,
    CAST(coalesce(d.discount_total, 0) AS DECIMAL(18,4)) AS discount_total,
    coalesce(ls.tax_total, 0) AS tax_total,
    CAST(0 AS DECIMAL(18,4)) AS shipping_total,
    CAST(coalesce(ls.subtotal, 0) - coalesce(d.discount_total, 0) + coalesce(ls.tax_total, 0) AS DECIMAL(18,4))
      AS grand_total,
    CAST(1 AS BIGINT) AS warehouse_id, h.source_system, d.invalid_reason AS promo_reject_reason
  FROM headers h
  LEFT JOIN line_subtotals ls USING (order_id)
  LEFT JOIN promo_discounts d USING (order_id)
  WHERE h.order_id NOT IN (SELECT order_id FROM unpriced_orders)
),
fact_lines AS (
  SELECT l.*, o.order_date, o.warehouse_id FROM lines l JOIN orders_fact o USING (order_id)
),
order_usd AS (
  SELECT o.order_id, o.currency_code, o.order_date, ar.rate AS usd_rate, ar.rate_missing
  FROM headers o JOIN asof_rates ar
    ON ar.from_currency = o.currency_code AND ar.to_currency = 'USD' AND ar.on_date = o.order_date
)
