-- The deal behind each subscription whose ledger rows name none.
WITH unnamed AS (
  SELECT subscription_id, min(reference) AS reference, min(loaded_ts) AS loaded_ts
  FROM subscription_ledger GROUP BY subscription_id HAVING count(opportunity_id) = 0
), created AS (
  SELECT o.opportunity_id, r.* FROM command_result r JOIN opportunity o ON r.command_id = 'create_subscription:' || o.opportunity_id
  WHERE r.status = 'ok'
), replied AS (
  SELECT remote_id AS subscription_id, arg_min(opportunity_id, (received_ts, result_id)) AS opportunity_id
  FROM created WHERE remote_id IS NOT NULL GROUP BY remote_id
), wins AS (
  SELECT opportunity_id, min(change_ts) AS won_ts FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won') GROUP BY 1
), lines AS (SELECT opportunity_id, unnest(line_items) AS li FROM opportunity), free AS (
  SELECT DISTINCT o.opportunity_id, o.account_id, w.won_ts FROM opportunity o JOIN wins w USING (opportunity_id)
  WHERE o.opportunity_id IN (SELECT l.opportunity_id FROM lines l JOIN crm_product p ON p.product_id = l.li.product_id
                             WHERE p.product_code LIKE '%CASH%')
    AND o.opportunity_id NOT IN (SELECT opportunity_id FROM subscription_ledger WHERE opportunity_id IS NOT NULL)
    AND o.opportunity_id NOT IN (SELECT opportunity_id FROM created)
), pairs AS (
  SELECT u.subscription_id, f.opportunity_id FROM unnamed u JOIN free f ON f.account_id = u.reference AND f.won_ts <= u.loaded_ts
  WHERE u.subscription_id NOT IN (SELECT subscription_id FROM replied)
), counted AS (
  SELECT subscription_id, count(*) AS candidates, min(opportunity_id) AS opportunity_id FROM pairs GROUP BY 1
), claims AS (SELECT opportunity_id, count(*) AS n FROM pairs GROUP BY 1), joined AS (
  SELECT u.*, r.opportunity_id AS replied, coalesce(c.candidates, 0) AS candidates,
    CASE WHEN c.candidates = 1 AND k.n = 1 THEN c.opportunity_id END AS only_deal
  FROM unnamed u LEFT JOIN replied r USING (subscription_id) LEFT JOIN counted c USING (subscription_id)
  LEFT JOIN claims k ON k.opportunity_id = c.opportunity_id
)
SELECT subscription_id, reference, coalesce(replied, only_deal) AS opportunity_id,
  CASE WHEN replied IS NOT NULL THEN 'reply' WHEN only_deal IS NOT NULL THEN 'only_deal'
       WHEN candidates > 0 THEN 'ambiguous' ELSE 'none' END AS basis, candidates
FROM joined
