-- Lines of each opportunity's chosen order.
WITH f AS (
  SELECT o.opportunity_id, min(s.order_id) AS order_id
  FROM opportunity o JOIN sales_order s ON s.quote_id = o.primary_quote_id GROUP BY o.opportunity_id
)
SELECT f.opportunity_id, f.order_id, it.order_item_id, it.product_id, it.quantity
FROM f JOIN (SELECT order_id, unnest(items) AS it FROM sales_order) s USING (order_id)
