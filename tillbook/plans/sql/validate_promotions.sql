SELECT order_id, promo_code, promotion_id, subtotal, invalid_reason FROM promo_checks
