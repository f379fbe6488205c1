-- Winning transitions, one row per distinct change.
SELECT DISTINCT change_id, change_ts, opportunity_id FROM opportunity_change
WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
  AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won')
