-- The ledger as stored.
SELECT reference, subscription_id, assoc_complete, opportunity_id, loaded_ts FROM subscription_ledger
