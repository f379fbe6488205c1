-- Envelopes per category.
WITH dec AS (
  SELECT request_id, received_ts,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.body') = 'VARCHAR'
              AND json_valid(json_extract_string(value, '$.body'))
              AND json_type(json_extract_string(value, '$.body')) = 'OBJECT'
              AND json_type(json_extract_string(value, '$.body'), '$.Opportunity_Id') = 'VARCHAR'
              AND json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') <> ''
         THEN json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') END AS opportunity_id
  FROM request_envelope
), v AS (
  SELECT d.*, o.opportunity_id IS NOT NULL AS known,
    row_number() OVER (PARTITION BY d.opportunity_id, o.opportunity_id IS NOT NULL ORDER BY d.received_ts, d.request_id) AS rn
  FROM dec d LEFT JOIN opportunity o ON o.opportunity_id = d.opportunity_id
), c AS (
  SELECT CASE WHEN opportunity_id IS NULL THEN 'invalid' WHEN NOT known THEN 'unknown'
              WHEN rn = 1 THEN 'first' ELSE 'repeat' END AS category FROM v
)
SELECT k.category, (SELECT count(*) FROM c WHERE c.category = k.category)::BIGINT AS envelopes
FROM (VALUES ('invalid'), ('unknown'), ('repeat'), ('first')) k(category)
