WITH urls AS (
  SELECT url FROM tracking_events UNION SELECT url FROM tracking_clicks
  UNION SELECT url FROM catalog_archive UNION SELECT url FROM catalog_live
)
SELECT url,
  CASE WHEN regexp_matches(split_part(url, '?', 1), '[0-9]+$')
       THEN TRY_CAST(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1) AS BIGINT) END AS digits_id,
  regexp_extract(url, '([^/]*)$', 1) AS last_segment
FROM urls WHERE url IS NOT NULL
