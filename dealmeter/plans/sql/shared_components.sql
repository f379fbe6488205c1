-- Components shared by several product names.
SELECT component_id, count(DISTINCT product_name)::BIGINT AS names, count(*)::BIGINT AS products
FROM crm_product WHERE component_id IS NOT NULL GROUP BY component_id HAVING count(DISTINCT product_name) >= 2
