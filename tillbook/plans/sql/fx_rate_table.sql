SELECT from_currency, to_currency, rate_date, CAST(rate AS DECIMAL(19,10)) AS rate, 0 AS rate_priority FROM merged_rates
UNION ALL
SELECT to_currency, from_currency, rate_date,
  CASE WHEN rate <> 0 THEN
    CAST(CAST((2 * CAST(1000000000000000000 AS HUGEINT) + CAST(rate * 100000000 AS HUGEINT))
              // (2 * CAST(rate * 100000000 AS HUGEINT)) AS DECIMAL(20,0)) * CAST(0.0000000001 AS DECIMAL(11,10)) AS DECIMAL(19,10)) END, 1
FROM merged_rates
