-- Opportunities winning more than once.
WITH t AS (
  SELECT DISTINCT change_id, change_ts, opportunity_id FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won')
)
SELECT opportunity_id, count(*)::BIGINT AS wins, min(change_ts) AS first_won_ts, max(change_ts) AS last_won_ts
FROM t GROUP BY opportunity_id HAVING count(*) >= 2
