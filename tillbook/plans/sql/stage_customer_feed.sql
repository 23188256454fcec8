SELECT row_number() OVER (ORDER BY customer_no NULLS FIRST, email NULLS FIRST) AS row_id,
  nullif(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'), '') AS customer_no,
  nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
  nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
  nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
  nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') AS phone,
  nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country_raw
FROM customer_feed
