-- Opportunities with several subscriptions in the ledger.
WITH s AS (SELECT DISTINCT opportunity_id, subscription_id FROM subscription_ledger WHERE opportunity_id IS NOT NULL)
SELECT opportunity_id, count(*)::BIGINT AS subscriptions,
  arg_min(subscription_id, TRY_CAST(subscription_id AS DECIMAL(38,0))) AS min_subscription_id,
  arg_max(subscription_id, TRY_CAST(subscription_id AS DECIMAL(38,0))) AS max_subscription_id
FROM s GROUP BY opportunity_id HAVING count(*) >= 2
