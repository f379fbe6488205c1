-- Orphaned references per check.
WITH lines AS (SELECT unnest(line_items).product_id AS product_id FROM opportunity),
items AS (SELECT unnest(items, recursive := true) FROM sales_order),
c AS (
  SELECT 'opportunity_account' AS k, count(*) AS n FROM opportunity WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM crm_account WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'opportunity_quote', count(*) FROM opportunity WHERE primary_quote_id IS NOT NULL AND primary_quote_id NOT IN (SELECT quote_id FROM sales_quote WHERE quote_id IS NOT NULL)
  UNION ALL SELECT 'line_product', count(*) FROM lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM crm_product)
  UNION ALL SELECT 'order_quote', count(*) FROM sales_order WHERE quote_id IS NOT NULL AND quote_id NOT IN (SELECT quote_id FROM sales_quote WHERE quote_id IS NOT NULL)
  UNION ALL SELECT 'item_product', count(*) FROM items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM crm_product)
  UNION ALL SELECT 'rate_item', count(*) FROM consumption_rate WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT order_item_id FROM items WHERE order_item_id IS NOT NULL)
  UNION ALL SELECT 'contract_customer', count(*) FROM core_contract WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM core_customer)
)
SELECT k AS check_name, n::BIGINT AS orphans FROM c
