SELECT order_id, promotion_id, invalid_reason, discount_total FROM promo_discounts
