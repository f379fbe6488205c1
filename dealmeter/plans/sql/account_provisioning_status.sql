-- Requests and ledger subscriptions per account.
WITH won AS (
  SELECT DISTINCT opportunity_id FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won')
), r AS (
  SELECT o.account_id, count(DISTINCT o.opportunity_id) AS requests FROM opportunity o JOIN won USING (opportunity_id)
  WHERE o.account_id IS NOT NULL GROUP BY o.account_id
), s AS (
  SELECT DISTINCT ON (subscription_id) * FROM subscription_ledger
), l AS (
  SELECT reference AS account_id, count(*) AS subscriptions,
    count(*) FILTER (WHERE lower(assoc_complete) = 'false') AS pending,
    count(*) FILTER (WHERE lower(assoc_complete) = 'true') AS complete
  FROM s GROUP BY reference
)
SELECT coalesce(r.account_id, l.account_id) AS account_id, coalesce(requests, 0)::BIGINT AS requests,
  coalesce(subscriptions, 0)::BIGINT AS subscriptions, coalesce(pending, 0)::BIGINT AS pending,
  coalesce(complete, 0)::BIGINT AS complete,
  (coalesce(subscriptions, 0) - coalesce(pending, 0) - coalesce(complete, 0))::BIGINT AS other
FROM r FULL OUTER JOIN l ON r.account_id = l.account_id
