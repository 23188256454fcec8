, feed AS (
  SELECT nullif(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'), '') AS customer_no,
    nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
    nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
    nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
    nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') AS phone,
    nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country,
    row_number() OVER (PARTITION BY nullif(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'), '') ORDER BY customer_no, email NULLS FIRST) AS nth
  FROM customer_feed
)
SELECT customer_id, customer_no, first_name, last_name, email, phone, country_code, status FROM customer_master
UNION ALL
SELECT NULL, customer_no, first_name, last_name, email, phone,
  CASE upper(country) WHEN 'UNITED STATES' THEN 'US' WHEN 'UNITED KINGDOM' THEN 'GB' WHEN 'IRELAND' THEN 'IE' WHEN 'GERMANY' THEN 'DE'
    WHEN 'FRANCE' THEN 'FR' WHEN 'CANADA' THEN 'CA' WHEN 'US' THEN 'US' WHEN 'GB' THEN 'GB' WHEN 'IE' THEN 'IE' WHEN 'DE' THEN 'DE'
    WHEN 'FR' THEN 'FR' WHEN 'CA' THEN 'CA' ELSE country END, 'ACTIVE'
FROM feed WHERE nth = 1 AND customer_no IS NOT NULL AND customer_no NOT IN (SELECT customer_no FROM customer_master)
