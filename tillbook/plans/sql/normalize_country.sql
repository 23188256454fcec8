SELECT nullif(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'), '') AS customer_no, country AS country_raw,
  CASE WHEN k IN ('UK', 'BRITAIN', 'GREAT BRITAIN', 'UNITED KINGDOM', 'ENGLAND') THEN 'GB'
       WHEN k IN ('EIRE', 'IRELAND') THEN 'IE'
       WHEN k IN ('USA', 'U.S.A.', 'UNITED STATES') THEN 'US'
       WHEN k IN ('DEUTSCHLAND', 'GERMANY') THEN 'DE'
       WHEN k = 'FRANCE' THEN 'FR' WHEN k = 'CANADA' THEN 'CA'
       WHEN regexp_full_match(k, '[A-Z]{2}') THEN k END AS country_code
FROM (SELECT *, upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS k FROM customer_feed)
