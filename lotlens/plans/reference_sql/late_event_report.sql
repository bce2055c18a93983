WITH e AS (
  SELECT program_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_us(ingest_ts) - epoch_us(event_ts) AS lag_us
  FROM tracking_events
)
SELECT program_id, day, count(*) AS events,
  count(*) FILTER (WHERE lag_us > 3600000000) AS late_1h,
  count(*) FILTER (WHERE lag_us > 86400000000) AS late_1d,
  CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_s
FROM e GROUP BY program_id, day
