SELECT from_currency, to_currency, rate_date, rate FROM merged_rates
