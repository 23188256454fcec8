-- Continues order_facts.sql with the customer feed as the master holds it.
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY customer_no NULLS FIRST, email NULLS FIRST) AS row_id FROM customer_feed
),
feed AS (
  SELECT coalesce(nullif(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'), ''), 'CUST-' || row_id) AS customer_no,
    nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
    nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
    lower(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '')) AS email,
    nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') AS phone,
    upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS k, loaded_at, row_id
  FROM numbered
),
coded AS (
  SELECT *, CASE WHEN k IN ('UK', 'BRITAIN', 'GREAT BRITAIN', 'UNITED KINGDOM', 'ENGLAND') THEN 'GB' WHEN k IN ('EIRE', 'IRELAND') THEN 'IE'
      WHEN k IN ('USA', 'U.S.A.', 'UNITED STATES') THEN 'US' WHEN k IN ('DEUTSCHLAND', 'GERMANY') THEN 'DE'
      WHEN k = 'FRANCE' THEN 'FR' WHEN k = 'CANADA' THEN 'CA' WHEN regexp_full_match(k, '[A-Z]{2}') THEN k END AS country_code
  FROM feed
)
