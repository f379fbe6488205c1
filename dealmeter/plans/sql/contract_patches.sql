-- Greatest pending subscription id per matched contract.
WITH pending AS (SELECT * FROM subscription_ledger WHERE lower(assoc_complete) = 'false'), matches AS (
  SELECT cu.customer_number AS reference, c.contract_id, c.customer_id, c.text_field_2
  FROM core_contract c JOIN core_customer cu ON cu.customer_id = c.customer_id
  WHERE lower(c.register_name) LIKE '%cashe%' AND cu.customer_number IN (SELECT reference FROM pending)
), best AS (
  SELECT reference, arg_max(subscription_id, TRY_CAST(subscription_id AS DECIMAL(38,0))) AS sid FROM pending GROUP BY reference
)
SELECT m.contract_id, b.sid AS text_field2, m.text_field_2 AS previous FROM matches m JOIN best b USING (reference)
