-- Smallest order of each opportunity's primary quote.
SELECT o.opportunity_id, min(s.order_id) AS order_id, count(*)::BIGINT AS order_count
FROM opportunity o JOIN sales_order s ON s.quote_id = o.primary_quote_id
GROUP BY o.opportunity_id
