-- Current state of every opportunity after the whole change stream.
WITH d AS (SELECT DISTINCT * FROM opportunity_change),
r AS (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY change_ts DESC, change_id DESC) AS rn FROM d)
SELECT opportunity_id, stage_name, opportunity_type, coalesce(op = 'delete', false) AS is_deleted,
  change_id AS last_change_id, change_ts AS last_change_ts
FROM r WHERE rn = 1
