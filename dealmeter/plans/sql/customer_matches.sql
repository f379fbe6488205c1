-- Existing billing customer of each account by exact reference.
WITH r AS (SELECT reference, min(billing_customer_id) AS id, count(*) AS n FROM billing_customer
           WHERE reference IS NOT NULL GROUP BY reference)
SELECT a.account_id, r.id AS billing_customer_id, r.id IS NULL AS is_new, coalesce(r.n, 0)::BIGINT AS matches
FROM crm_account a LEFT JOIN r ON r.reference = a.account_id
