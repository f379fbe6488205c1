-- Complete rate card of every order.
WITH items AS (
  SELECT s.order_id, s.account_id, it.order_item_id, it.product_id, it.quantity
  FROM (SELECT order_id, account_id, unnest(items) AS it FROM sales_order) s
), card AS (
  SELECT i.order_id, i.order_item_id, i.product_id, p.product_name, r.schedule_id, r.rate_id,
         r.rate_name, r.lower_bound, r.unit_price, i.account_id, a.account_name
  FROM items i
  JOIN consumption_rate r ON r.order_item_id = i.order_item_id
  JOIN crm_product p ON p.product_id = i.product_id
  JOIN crm_account a ON a.account_id = i.account_id
  WHERE i.order_item_id IS NOT NULL AND r.schedule_id IS NOT NULL AND r.rate_name IS NOT NULL
    AND r.lower_bound IS NOT NULL AND r.unit_price IS NOT NULL AND p.product_name IS NOT NULL
    AND a.account_name IS NOT NULL
), tiers AS (
  SELECT c.*, CAST(row_number() OVER w AS BIGINT) AS tier_no, lower_bound AS starting_quantity,
         CAST(lead(lower_bound) OVER w - 1 AS DECIMAL(18,4)) AS ending_quantity
  FROM card c WINDOW w AS (PARTITION BY order_id, product_name ORDER BY lower_bound, rate_id)
), mapped AS (
  SELECT DISTINCT product_name, component_id FROM crm_product WHERE component_id IS NOT NULL
)
SELECT order_id, order_item_id, product_id, product_name, schedule_id, rate_id, rate_name, lower_bound, unit_price, account_id, account_name FROM card
