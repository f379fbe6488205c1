-- Current stage of every opportunity.
WITH d AS (SELECT DISTINCT * FROM opportunity_change),
r AS (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY change_ts DESC, change_id DESC) AS rn,
             count(*) OVER (PARTITION BY opportunity_id) AS n FROM d)
SELECT opportunity_id, stage_name, opportunity_type, coalesce(op = 'delete', false) AS is_deleted,
  change_ts AS last_change_ts, n::BIGINT AS changes
FROM r WHERE rn = 1
