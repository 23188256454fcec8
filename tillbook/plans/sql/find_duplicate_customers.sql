SELECT DISTINCT source_id, target_id FROM (
  SELECT customer_id AS source_id, min(customer_id) OVER (PARTITION BY k) AS target_id, count(*) OVER (PARTITION BY k) AS n
  FROM (SELECT customer_id, 'e:' || lower(trim(email)) AS k FROM customer_master
        WHERE status = 'ACTIVE' AND email IS NOT NULL AND lower(trim(email)) <> '')
  UNION ALL
  SELECT customer_id, min(customer_id) OVER (PARTITION BY k), count(*) OVER (PARTITION BY k)
  FROM (SELECT customer_id, 'n:' || lower(trim(last_name)) || '|' || regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS k
        FROM customer_master
        WHERE status = 'ACTIVE' AND coalesce(lower(trim(last_name)), '') <> ''
          AND regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') <> '')
) WHERE n > 1 AND source_id <> target_id
