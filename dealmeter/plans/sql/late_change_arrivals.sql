-- Daily lateness profile.
WITH d AS (SELECT DISTINCT change_id, change_ts,
  floor((epoch_us(received_ts) - epoch_us(change_ts)) / 1000000)::BIGINT AS lat FROM opportunity_change)
SELECT CAST(change_ts AT TIME ZONE 'UTC' AS DATE) AS change_date, count(*)::BIGINT AS changes,
  count(*) FILTER (WHERE lat > 3600)::BIGINT AS late, max(lat)::BIGINT AS max_lateness_seconds
FROM d GROUP BY 1
