-- Priced order product names mapped to billing components.
WITH items AS (
  SELECT s.order_id, it.order_item_id, it.product_id
  FROM (SELECT order_id, unnest(items) AS it FROM sales_order) s
), named AS (
  SELECT DISTINCT i.order_id, p.product_name FROM items i JOIN crm_product p ON p.product_id = i.product_id
  WHERE i.order_item_id IN (SELECT order_item_id FROM consumption_rate)
)
SELECT n.order_id, n.product_name, m.component_id
FROM named n JOIN (SELECT DISTINCT product_name, component_id FROM crm_product WHERE component_id IS NOT NULL) m
  ON m.product_name = n.product_name
