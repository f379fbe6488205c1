-- Quotes with several orders.
WITH o AS (SELECT quote_id, order_id, coalesce(len(items), 0) AS n FROM sales_order WHERE quote_id IS NOT NULL)
SELECT quote_id, count(*)::BIGINT AS orders, min(order_id) AS chosen_order_id,
  (sum(n) - arg_min(n, order_id))::BIGINT AS ignored_items
FROM o GROUP BY quote_id HAVING count(*) >= 2
