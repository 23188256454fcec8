SELECT product_id AS child_key FROM stock_moves
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
