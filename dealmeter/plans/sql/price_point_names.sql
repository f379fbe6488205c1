-- Deterministic price point names of every order.
WITH items AS (
  SELECT s.order_id, s.account_id, it.product_id
  FROM (SELECT order_id, account_id, unnest(items) AS it FROM sales_order) s
), g AS (
  SELECT i.order_id, p.product_name, min(a.account_name) AS account_name
  FROM items i JOIN crm_product p ON p.product_id = i.product_id
  JOIN crm_account a ON a.account_id = i.account_id
  GROUP BY i.order_id, p.product_name
)
SELECT order_id, product_name, account_name || '_' || CAST(45205 + (('0x' || substr(md5(order_id || '|' || product_name), 1, 8))::UBIGINT % 940274) AS VARCHAR) AS name FROM g
