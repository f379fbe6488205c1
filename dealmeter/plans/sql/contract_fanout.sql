-- Contract writes of naive reconciliation per account.
WITH pending AS (SELECT * FROM subscription_ledger WHERE lower(assoc_complete) = 'false'), matches AS (
  SELECT cu.customer_number AS reference, c.contract_id, c.customer_id, c.text_field_2
  FROM core_contract c JOIN core_customer cu ON cu.customer_id = c.customer_id
  WHERE lower(c.register_name) LIKE '%cashe%' AND cu.customer_number IN (SELECT reference FROM pending)
),
m AS (SELECT reference, count(DISTINCT contract_id) AS c FROM matches GROUP BY reference),
n AS (SELECT reference, count(*) AS n FROM pending GROUP BY reference)
SELECT reference, c::BIGINT AS contracts, n::BIGINT AS pending_rows, (c * n)::BIGINT AS pairs, (c * c * n)::BIGINT AS naive_writes
FROM m JOIN n USING (reference)
