-- traffic_totals
SELECT (SELECT count(*) FROM raw_clicks WHERE strftime(click_ts AT TIME ZONE 'UTC', '%Y-%m') BETWEEN '2025-01' AND '2025-12'
   AND strftime(click_ts AT TIME ZONE 'UTC', '%Y-%m') NOT IN ('2025-06', '2025-07')) AS clicks,
  (SELECT count(DISTINCT lot_id) FROM rep_attributed) AS total_items_with_bids
