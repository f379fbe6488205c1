-- Ledger rows not yet associated with contracts.
SELECT * FROM subscription_ledger WHERE lower(assoc_complete) = 'false'
