-- Volume tiers of won, usage-billed opportunities per mapped product name.
WITH won AS (
  SELECT DISTINCT opportunity_id FROM opportunity_change
  WHERE op = 'update' AND lower(stage_name) = 'closed won' AND lower(opportunity_type) = 'new logo'
    AND (old_stage_name IS NULL OR lower(old_stage_name) <> 'closed won')
), found AS (
  SELECT o.* FROM opportunity o JOIN won w USING (opportunity_id)
), gated AS (
  SELECT f.* FROM found f WHERE EXISTS (
    SELECT 1 FROM (SELECT unnest(f2.line_items) AS li FROM found f2 WHERE f2.opportunity_id = f.opportunity_id) l
    JOIN crm_product p ON p.product_id = l.li.product_id WHERE p.product_code LIKE '%CASH%')
), quoted AS (
  SELECT g.* FROM gated g WHERE g.primary_quote_id IN (SELECT quote_id FROM sales_quote)
), first_order AS (
  SELECT q.opportunity_id, q.account_id, min(s.order_id) AS order_id
  FROM quoted q JOIN sales_order s ON s.quote_id = q.primary_quote_id
  GROUP BY q.opportunity_id, q.account_id
), lines AS (
  SELECT f.opportunity_id, f.account_id, it.order_item_id, it.product_id
  FROM first_order f JOIN (SELECT order_id, unnest(items) AS it FROM sales_order) s USING (order_id)
), card AS (
  SELECT l.opportunity_id, p.product_name, r.schedule_id, r.rate_id, r.lower_bound, r.unit_price
  FROM lines l
  JOIN consumption_rate r ON r.order_item_id = l.order_item_id
  JOIN crm_product p ON p.product_id = l.product_id
  JOIN crm_account a ON a.account_id = l.account_id
  WHERE r.schedule_id IS NOT NULL AND r.rate_name IS NOT NULL AND r.lower_bound IS NOT NULL
    AND r.unit_price IS NOT NULL AND p.product_name IS NOT NULL AND a.account_name IS NOT NULL
), mapped AS (
  SELECT c.*, m.component_id FROM card c
  JOIN (SELECT DISTINCT product_name, component_id FROM crm_product WHERE component_id IS NOT NULL) m
    USING (product_name)
)
SELECT opportunity_id, product_name, component_id,
  CAST(row_number() OVER w AS BIGINT) AS tier_no,
  lower_bound AS starting_quantity,
  CAST(lead(lower_bound) OVER w - 1 AS DECIMAL(18,4)) AS ending_quantity,
  unit_price, schedule_id, rate_id
FROM mapped
WINDOW w AS (PARTITION BY opportunity_id, product_name ORDER BY lower_bound, rate_id)
