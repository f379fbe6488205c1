-- Subscriptions that billing created but the ledger does not hold, for deals with a known account.
WITH created AS (
  SELECT remote_id, substr(command_id, length('create_subscription:') + 1) AS opportunity_id,
    row_number() OVER (PARTITION BY remote_id ORDER BY received_ts, result_id) AS n
  FROM command_result
  WHERE starts_with(command_id, 'create_subscription:') AND status = 'ok' AND remote_id IS NOT NULL
)
SELECT o.account_id AS reference, c.remote_id AS subscription_id, 'FALSE' AS assoc_complete, c.opportunity_id
FROM created c JOIN opportunity o USING (opportunity_id)
WHERE c.n = 1 AND o.account_id IS NOT NULL
  AND c.remote_id NOT IN (SELECT subscription_id FROM subscription_ledger WHERE subscription_id IS NOT NULL)
