SELECT order_id, currency_code, order_date, usd_rate, rate_missing FROM order_usd
