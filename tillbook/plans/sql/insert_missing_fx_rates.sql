SELECT from_currency, to_currency, rate_date, CAST(rate AS DECIMAL(18,8)) AS rate FROM fx_rates
UNION ALL
SELECT from_currency, to_currency, rate_date, rate FROM fx_feed_best b
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.from_currency = b.from_currency AND r.to_currency = b.to_currency AND r.rate_date = b.rate_date)
