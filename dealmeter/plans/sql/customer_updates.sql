-- Values of CRM accounts that their billing customers lack.
WITH first AS (
  SELECT * FROM billing_customer WHERE reference IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reference ORDER BY billing_customer_id) = 1
), changed AS (
  SELECT b.billing_customer_id, b.reference,
    CASE WHEN a.account_name <> '' AND a.account_name IS DISTINCT FROM b.organization THEN a.account_name END AS organization,
    CASE WHEN a.email <> '' AND a.email IS DISTINCT FROM b.email THEN a.email END AS email
  FROM first b JOIN crm_account a ON a.account_id = b.reference
)
SELECT * FROM changed WHERE organization IS NOT NULL OR email IS NOT NULL
