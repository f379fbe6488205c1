-- Billing references that match an account only after trimming and lower-casing.
SELECT b.billing_customer_id, b.reference, a.account_id
FROM billing_customer b
JOIN crm_account a ON lower(regexp_replace(a.account_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(b.reference, '^\s+|\s+$', '', 'g'))
WHERE b.reference IS NOT NULL AND b.reference NOT IN (SELECT account_id FROM crm_account WHERE account_id IS NOT NULL)
