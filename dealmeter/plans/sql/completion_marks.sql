-- Accounts to mark complete.
WITH pending AS (SELECT * FROM subscription_ledger WHERE lower(assoc_complete) = 'false'), matches AS (
  SELECT cu.customer_number AS reference, c.contract_id, c.customer_id, c.text_field_2
  FROM core_contract c JOIN core_customer cu ON cu.customer_id = c.customer_id
  WHERE lower(c.register_name) LIKE '%cashe%' AND cu.customer_number IN (SELECT reference FROM pending)
) SELECT DISTINCT reference, 'TRUE' AS assoc_complete FROM matches
