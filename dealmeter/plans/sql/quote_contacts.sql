-- Primary quote contact of each opportunity.
SELECT o.opportunity_id, q.quote_id, q.primary_contact.contact_id AS contact_id, q.primary_contact.email AS contact_email
FROM opportunity o JOIN sales_quote q ON q.quote_id = o.primary_quote_id
