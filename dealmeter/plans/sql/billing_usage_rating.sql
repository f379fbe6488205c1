-- Metered usage per subscription, component and month, priced by the tiers of its deal.
WITH usage AS (
  SELECT subscription_id, component_id, period_start, CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS quantity
  FROM (SELECT DISTINCT usage_id, subscription_id, component_id, period_start, quantity FROM usage_event) GROUP BY ALL
), deals AS (
  SELECT subscription_id, min(opportunity_id) AS opportunity_id FROM subscription_ledger GROUP BY 1
), first_order AS (
  SELECT o.opportunity_id, o.account_id, min(s.order_id) AS order_id
  FROM opportunity o JOIN sales_quote q ON q.quote_id = o.primary_quote_id JOIN sales_order s ON s.quote_id = q.quote_id
  WHERE o.opportunity_id IN (SELECT opportunity_id FROM deals) GROUP BY 1, 2
), items AS (SELECT order_id, unnest(items) AS item FROM sales_order), tiers AS (
  SELECT f.opportunity_id, p.product_name, m.component_id, r.schedule_id, r.lower_bound, r.unit_price,
    row_number() OVER w AS tier_no, lead(r.lower_bound) OVER w - 1 AS upper_bound
  FROM first_order f JOIN items i USING (order_id)
  JOIN consumption_rate r ON r.order_item_id = i.item.order_item_id
  JOIN crm_product p ON p.product_id = i.item.product_id
  JOIN crm_account a ON a.account_id = f.account_id
  JOIN (SELECT DISTINCT product_name, component_id FROM crm_product WHERE component_id IS NOT NULL) m
    ON m.product_name = p.product_name
  WHERE r.schedule_id IS NOT NULL AND r.rate_name IS NOT NULL AND r.lower_bound IS NOT NULL
    AND r.unit_price IS NOT NULL AND a.account_name IS NOT NULL
  WINDOW w AS (PARTITION BY f.opportunity_id, p.product_name ORDER BY r.lower_bound, r.rate_id)
), valid AS (
  SELECT opportunity_id, product_name FROM tiers GROUP BY ALL
  HAVING count(DISTINCT schedule_id) = 1 AND count(*) FILTER (WHERE upper_bound < lower_bound) = 0
), sent AS (SELECT t.* FROM tiers t JOIN valid USING (opportunity_id, product_name)), names AS (
  SELECT opportunity_id, component_id, count(DISTINCT product_name) AS n, min(product_name) AS product_name
  FROM sent GROUP BY ALL
), placed AS (
  SELECT u.*, n.n, n.product_name AS name, d.opportunity_id,
    (SELECT max(s.tier_no) FROM sent s WHERE s.opportunity_id = d.opportunity_id AND s.component_id = u.component_id
     AND s.product_name = n.product_name AND s.lower_bound <= u.quantity) AS reached
  FROM usage u LEFT JOIN deals d USING (subscription_id)
  LEFT JOIN names n ON n.opportunity_id = d.opportunity_id AND n.component_id = u.component_id
)
SELECT p.subscription_id, p.component_id, p.period_start, p.quantity, CASE WHEN p.n = 1 THEN p.name END AS product_name,
  CASE WHEN p.n = 1 THEN p.reached END AS tier_no, s.unit_price,
  CAST(round(CAST(p.quantity AS DECIMAL(20,4)) * s.unit_price, 6) AS DECIMAL(38,6)) AS amount,
  CASE WHEN p.n IS NULL THEN 'no_tiers' WHEN p.n > 1 THEN 'ambiguous' WHEN p.reached IS NULL THEN 'below_first_tier'
    ELSE 'rated' END AS status
FROM placed p LEFT JOIN sent s ON p.n = 1 AND s.opportunity_id = p.opportunity_id AND s.product_name = p.name
  AND s.tier_no = p.reached
