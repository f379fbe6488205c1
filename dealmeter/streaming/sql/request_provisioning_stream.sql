-- How far each posted request gets, and its valid price points when it can be planned.
WITH dec AS (
  SELECT request_id, received_ts,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.body') = 'VARCHAR'
              AND json_valid(json_extract_string(value, '$.body'))
              AND json_type(json_extract_string(value, '$.body')) = 'OBJECT'
              AND json_type(json_extract_string(value, '$.body'), '$.Opportunity_Id') = 'VARCHAR'
              AND json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') <> ''
         THEN json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') END AS opportunity_id
  FROM request_envelope
), requested AS (
  SELECT d.opportunity_id, arg_min(d.request_id, (d.received_ts, d.request_id)) AS request_id
  FROM dec d JOIN opportunity o ON o.opportunity_id = d.opportunity_id GROUP BY d.opportunity_id
), found AS (
  SELECT o.* FROM opportunity o JOIN requested w USING (opportunity_id)
), cash_lines AS (
  SELECT f.opportunity_id, count(*) AS n
  FROM (SELECT opportunity_id, unnest(line_items) AS li FROM found) f
  JOIN crm_product p ON p.product_id = f.li.product_id
  WHERE p.product_code LIKE '%CASH%' GROUP BY f.opportunity_id
), gated AS (
  SELECT f.* FROM found f WHERE opportunity_id IN (SELECT opportunity_id FROM cash_lines)
), quoted AS (
  SELECT g.* FROM gated g WHERE g.primary_quote_id IN (SELECT quote_id FROM sales_quote)
), first_order AS (
  SELECT q.opportunity_id, q.account_id, min(s.order_id) AS order_id
  FROM quoted q JOIN sales_order s ON s.quote_id = q.primary_quote_id
  GROUP BY q.opportunity_id, q.account_id
), with_account AS (
  SELECT * FROM first_order WHERE account_id IN (SELECT account_id FROM crm_account)
), lines AS (
  SELECT f.opportunity_id, f.account_id, it.order_item_id, it.product_id
  FROM first_order f JOIN (SELECT order_id, unnest(items) AS it FROM sales_order) s USING (order_id)
), card AS (
  SELECT l.opportunity_id, l.account_id, a.account_name, p.product_name, r.schedule_id, r.rate_id,
         r.lower_bound, r.unit_price
  FROM lines l
  JOIN consumption_rate r ON r.order_item_id = l.order_item_id
  JOIN crm_product p ON p.product_id = l.product_id
  JOIN crm_account a ON a.account_id = l.account_id
  WHERE r.schedule_id IS NOT NULL AND r.rate_name IS NOT NULL AND r.lower_bound IS NOT NULL
    AND r.unit_price IS NOT NULL AND p.product_name IS NOT NULL AND a.account_name IS NOT NULL
), priced AS (
  SELECT DISTINCT opportunity_id, account_id FROM card
), tiers AS (
  SELECT c.*, m.component_id, CAST(row_number() OVER w AS BIGINT) AS tier_no,
    lower_bound AS starting_quantity, CAST(lead(lower_bound) OVER w - 1 AS DECIMAL(18,4)) AS ending_quantity
  FROM card c JOIN (SELECT DISTINCT product_name, component_id FROM crm_product WHERE component_id IS NOT NULL) m
    USING (product_name)
  WINDOW w AS (PARTITION BY opportunity_id, product_name ORDER BY lower_bound, rate_id)
), price_points AS (
  SELECT opportunity_id, product_name, min(component_id) AS component_id,
    min(account_name) || '_' || CAST(45205 + (('0x' || substr(md5(opportunity_id || '|' || product_name), 1, 8))::UBIGINT % 940274) AS VARCHAR) AS name,
    count(*)::BIGINT AS tiers,
    (count(DISTINCT schedule_id) = 1 AND count(*) FILTER (WHERE ending_quantity < starting_quantity) = 0) AS valid
  FROM tiers GROUP BY opportunity_id, product_name
)
SELECT r.opportunity_id, r.request_id, outcome,
  CASE WHEN outcome = 'planned' THEN (SELECT count(*) FROM price_points p WHERE p.opportunity_id = r.opportunity_id AND p.valid)
       ELSE 0 END AS price_points
FROM (
  SELECT *, CASE
    WHEN opportunity_id IN (SELECT opportunity_id FROM subscription_ledger WHERE opportunity_id IS NOT NULL) THEN 'recorded'
    WHEN opportunity_id NOT IN (SELECT opportunity_id FROM gated) THEN 'not_usage'
    WHEN opportunity_id NOT IN (SELECT opportunity_id FROM quoted) THEN 'no_quote'
    WHEN opportunity_id NOT IN (SELECT opportunity_id FROM first_order) THEN 'no_order'
    WHEN opportunity_id NOT IN (SELECT opportunity_id FROM with_account) THEN 'no_account'
    WHEN opportunity_id NOT IN (SELECT opportunity_id FROM priced) THEN 'no_rates'
    ELSE 'planned' END AS outcome
  FROM requested
) r
