-- Billing email of each opportunity's account.
SELECT o.opportunity_id, o.account_id,
  coalesce(a.email, q.primary_contact.email, 'noemail@example.com') AS email,
  CASE WHEN a.email IS NOT NULL THEN 'account' WHEN q.primary_contact.email IS NOT NULL THEN 'contact'
       ELSE 'placeholder' END AS source
FROM opportunity o JOIN crm_account a ON a.account_id = o.account_id
LEFT JOIN sales_quote q ON q.quote_id = o.primary_quote_id
