SELECT promotion_id, order_id, discount_applied, redeemed_on FROM (
  SELECT d.promotion_id, d.order_id, d.discount_total AS discount_applied, d.order_date AS redeemed_on,
    p.max_redemptions, p.times_redeemed,
    row_number() OVER (PARTITION BY d.promotion_id ORDER BY d.order_date, d.external_order_ref) AS pos
  FROM promo_discounts d JOIN promotions p USING (promotion_id)
  WHERE d.invalid_reason IS NULL
) WHERE max_redemptions IS NULL OR times_redeemed + pos <= max_redemptions
