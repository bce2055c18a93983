WITH bids AS (
  SELECT program_id,
    CASE WHEN regexp_matches(split_part(url, '?', 1), '[0-9]+$')
         THEN TRY_CAST(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1) AS BIGINT) END AS url_id,
    regexp_replace(value, '^\s+|\s+$', '', 'g') AS value, event_ts, session_id
  FROM tracking_events
  WHERE category = 'bid' AND action = 'placed' AND value IS NOT NULL
    AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
)
SELECT program_id, url_id, value, min(event_ts) AS first_event_ts, count(*) AS events,
  first(session_id ORDER BY event_ts, session_id NULLS FIRST) AS first_session_id
FROM bids GROUP BY program_id, url_id, value
