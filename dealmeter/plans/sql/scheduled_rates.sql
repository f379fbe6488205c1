-- Order lines with their rates; lines without rates keep one row of nulls.
WITH items AS (
  SELECT s.order_id, it.order_item_id, it.product_id
  FROM (SELECT order_id, unnest(items) AS it FROM sales_order) s
)
SELECT i.order_id, i.order_item_id, i.product_id, r.schedule_id, r.rate_id, r.rate_name, r.lower_bound, r.unit_price
FROM items i LEFT JOIN consumption_rate r ON r.order_item_id = i.order_item_id
