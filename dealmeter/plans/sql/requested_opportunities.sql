-- Opportunity records of distinct won requests.
WITH won AS (
  SELECT DISTINCT opportunity_id FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won')
)
SELECT o.opportunity_id, o.account_id, o.primary_quote_id FROM opportunity o JOIN won USING (opportunity_id)
