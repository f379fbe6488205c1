-- The change feed without copies, with lateness.
SELECT DISTINCT *, floor((epoch_us(received_ts) - epoch_us(change_ts)) / 1000000)::BIGINT AS lateness_seconds,
  floor((epoch_us(received_ts) - epoch_us(change_ts)) / 1000000) > 3600 AS is_late
FROM opportunity_change
