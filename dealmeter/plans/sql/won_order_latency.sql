-- Seconds from each won opportunity's first win to the first order of its primary quote.
WITH wins AS (
  SELECT opportunity_id, min(change_ts) AS first_won_ts FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won')
  GROUP BY opportunity_id
), first_order AS (
  SELECT quote_id, min(created_ts) AS first_order_ts FROM sales_order WHERE quote_id IS NOT NULL GROUP BY quote_id
)
SELECT w.opportunity_id, w.first_won_ts, f.first_order_ts,
  floor((epoch_us(f.first_order_ts) - epoch_us(w.first_won_ts)) / 1000000)::BIGINT AS latency_seconds
FROM wins w LEFT JOIN opportunity o ON o.opportunity_id = w.opportunity_id
LEFT JOIN first_order f ON f.quote_id = o.primary_quote_id
