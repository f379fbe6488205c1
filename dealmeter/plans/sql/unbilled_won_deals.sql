-- Won usage deals that no ledger row names, and where their hand-off broke.
WITH wins AS (
  SELECT opportunity_id, min(change_ts) AS won_ts FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won') GROUP BY 1
), posted AS (
  SELECT DISTINCT
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.body') = 'VARCHAR'
              AND json_valid(json_extract_string(value, '$.body'))
              AND json_type(json_extract_string(value, '$.body')) = 'OBJECT'
              AND json_type(json_extract_string(value, '$.body'), '$.Opportunity_Id') = 'VARCHAR'
         THEN json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') END AS opportunity_id
  FROM request_envelope
), deals AS (
  SELECT opportunity_id, account_id FROM opportunity o
  WHERE lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND opportunity_id IN (SELECT l.opportunity_id FROM (SELECT opportunity_id, unnest(line_items) AS li FROM opportunity) l
                           JOIN crm_product p ON p.product_id = l.li.product_id WHERE p.product_code LIKE '%CASH%')
    AND opportunity_id NOT IN (SELECT opportunity_id FROM subscription_ledger WHERE opportunity_id IS NOT NULL)
)
SELECT d.opportunity_id, d.account_id,
  CASE WHEN 'create_subscription:' || d.opportunity_id IN (SELECT command_id FROM command_result WHERE status = 'ok')
         THEN 'not_recorded'
       WHEN d.opportunity_id IN (SELECT opportunity_id FROM posted WHERE opportunity_id IS NOT NULL) THEN 'not_provisioned'
       WHEN w.won_ts IS NOT NULL THEN 'never_posted' ELSE 'never_fired' END AS broke_at,
  w.won_ts,
  coalesce(d.account_id IN (SELECT reference FROM subscription_ledger WHERE opportunity_id IS NULL), false) AS maybe_billed
FROM deals d LEFT JOIN wins w USING (opportunity_id)
