-- Decoded envelopes; the error wording is free, so only its presence is compared.
WITH dec AS (
  SELECT request_id, received_ts,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.body') = 'VARCHAR'
              AND json_valid(json_extract_string(value, '$.body'))
              AND json_type(json_extract_string(value, '$.body')) = 'OBJECT'
              AND json_type(json_extract_string(value, '$.body'), '$.Opportunity_Id') = 'VARCHAR'
              AND json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') <> ''
         THEN json_extract_string(json_extract_string(value, '$.body'), '$.Opportunity_Id') END AS opportunity_id
  FROM request_envelope
) SELECT request_id, received_ts, opportunity_id, opportunity_id IS NULL AS has_error FROM dec
