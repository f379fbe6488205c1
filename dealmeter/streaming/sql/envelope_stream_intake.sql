-- Earliest valid envelope of each known opportunity.
WITH dec AS (
  SELECT request_id, received_ts,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.body') = 'VARCHAR'
              AND json_valid(json_extract_string(value, '$.body'))
              AND json_type(json_extract_string(value, '$.body')) = 'OBJECT'
              AND json_type(json_extract_string(value, '$.body'), '$.Opportunity_Id') = 'VARCHAR'
              AND json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') <> ''
         THEN json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') END AS opportunity_id
  FROM request_envelope
)
SELECT d.opportunity_id, arg_min(d.request_id, (d.received_ts, d.request_id)) AS request_id, min(d.received_ts) AS received_ts
FROM dec d JOIN opportunity o ON o.opportunity_id = d.opportunity_id
GROUP BY d.opportunity_id
