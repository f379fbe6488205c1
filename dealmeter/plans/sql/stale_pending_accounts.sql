-- Pending accounts no usage contract matches.
WITH pending AS (SELECT * FROM subscription_ledger WHERE lower(assoc_complete) = 'false'), matches AS (
  SELECT cu.customer_number AS reference, c.contract_id, c.customer_id, c.text_field_2
  FROM core_contract c JOIN core_customer cu ON cu.customer_id = c.customer_id
  WHERE lower(c.register_name) LIKE '%cashe%' AND cu.customer_number IN (SELECT reference FROM pending)
)
SELECT p.reference, count(*)::BIGINT AS pending, min(p.loaded_ts) AS oldest,
  p.reference IN (SELECT customer_number FROM core_customer WHERE customer_number IS NOT NULL) AS has_customer
FROM pending p WHERE p.reference NOT IN (SELECT reference FROM matches) GROUP BY p.reference
