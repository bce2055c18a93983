WITH r AS (
  SELECT program_id, strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, COALESCE(source, 'uncertain') AS channel, session_id
  FROM tracking_events WHERE category = 'registration' AND action = 'completed'
)
SELECT program_id, month, channel, count(session_id) AS registered, count(DISTINCT session_id) AS sessions
FROM r GROUP BY program_id, month, channel
