WITH urls AS (
  SELECT url, created AS happened_at, 'listed' AS kind, NULL AS value, NULL AS session_id, NULL AS source FROM catalog_archive
  UNION ALL SELECT url, created, 'listed', NULL, NULL, NULL FROM catalog_live
  UNION ALL SELECT url, click_ts, 'clicked', NULL, NULL, NULL FROM tracking_clicks
  UNION ALL SELECT url, event_ts, CASE category || '/' || action WHEN 'lot/view' THEN 'viewed' WHEN 'watchlist/added' THEN 'watched' ELSE 'tracked_bid' END,
    CASE WHEN category = 'bid' THEN regexp_replace(value, '^\s+|\s+$', '', 'g') END, session_id, source
  FROM tracking_events WHERE category || '/' || action IN ('lot/view', 'watchlist/added', 'bid/placed')
),
events AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1), '') AS BIGINT) AS lot_id, happened_at, kind,
    CASE WHEN regexp_full_match(value, '[0-9]+(\.0+)?') THEN TRY_CAST(value AS DECIMAL(18,2)) END AS amount, NULL::BIGINT AS user_id, session_id, source FROM urls
  UNION ALL SELECT lot_id, logged_at, 'high_bid', current_high_bid, NULL, NULL, NULL FROM bid_audit_log
  UNION ALL SELECT lot_id, bid_time, 'ledger_bid', amount, web_user_id, NULL, NULL FROM entered_bids
  UNION ALL SELECT i.lot_id, end_date, 'ended', amount, winner_user_id, NULL, NULL FROM inventory_lots i LEFT JOIN lot_awards USING (lot_id)
)
SELECT * FROM events WHERE lot_id IS NOT NULL
