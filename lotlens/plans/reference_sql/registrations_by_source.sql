-- registrations_by_source
SELECT COALESCE(source, 'uncertain') AS channel, count(session_id) AS registered FROM raw_registrations
WHERE strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') BETWEEN '2025-01' AND '2025-12'
  AND strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') NOT IN ('2025-06', '2025-07')
GROUP BY 1
