-- Usage contracts of accounts without pending rows that do not carry the account's subscription id.
WITH accounts AS (
  SELECT reference, arg_max(subscription_id, CAST(subscription_id AS HUGEINT)) AS subscription_id
  FROM subscription_ledger GROUP BY reference
  HAVING count(*) FILTER (WHERE lower(assoc_complete) = 'false') = 0
)
SELECT c.contract_id, a.reference, a.subscription_id AS text_field2, c.text_field_2 AS previous,
  coalesce((SELECT CASE WHEN bool_or(r.status = 'ok') THEN 'ok' ELSE 'error' END FROM command_result r
            WHERE r.command_id = 'patch_contract:' || c.contract_id || '|' || a.subscription_id HAVING count(*) > 0), 'none') AS reply
FROM core_contract c JOIN core_customer u USING (customer_id) JOIN accounts a ON a.reference = u.customer_number
WHERE lower(c.register_name) LIKE '%cashe%' AND c.text_field_2 IS DISTINCT FROM a.subscription_id
