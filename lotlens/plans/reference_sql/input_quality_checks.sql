WITH checks AS (
  SELECT 'catalog_archive' AS table_name, 'house' AS check_name, count(*) AS rows, count(*) FILTER (house_id IS NOT NULL AND house_id NOT IN (SELECT house_id FROM house_list WHERE house_id IS NOT NULL)) AS failed FROM catalog_archive
  UNION ALL SELECT 'catalog_archive' AS table_name, 'category' AS check_name, count(*) AS rows, count(*) FILTER (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM catalog_categories WHERE category_id IS NOT NULL)) AS failed FROM catalog_archive
  UNION ALL SELECT 'catalog_live' AS table_name, 'house' AS check_name, count(*) AS rows, count(*) FILTER (house_id IS NOT NULL AND house_id NOT IN (SELECT house_id FROM house_list WHERE house_id IS NOT NULL)) AS failed FROM catalog_live
  UNION ALL SELECT 'catalog_live' AS table_name, 'category' AS check_name, count(*) AS rows, count(*) FILTER (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM catalog_categories WHERE category_id IS NOT NULL)) AS failed FROM catalog_live
  UNION ALL SELECT 'auction_sessions' AS table_name, 'house' AS check_name, count(*) AS rows, count(*) FILTER (house_id IS NOT NULL AND house_id NOT IN (SELECT house_id FROM house_list WHERE house_id IS NOT NULL)) AS failed FROM auction_sessions
  UNION ALL SELECT 'inventory_lots' AS table_name, 'auction' AS check_name, count(*) AS rows, count(*) FILTER (auction_id IS NOT NULL AND auction_id NOT IN (SELECT auction_id FROM auction_sessions WHERE auction_id IS NOT NULL)) AS failed FROM inventory_lots
  UNION ALL SELECT 'inventory_lots' AS table_name, 'category' AS check_name, count(*) AS rows, count(*) FILTER (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM unified_categories WHERE category_id IS NOT NULL)) AS failed FROM inventory_lots
  UNION ALL SELECT 'bid_audit_log' AS table_name, 'lot' AS check_name, count(*) AS rows, count(*) FILTER (lot_id IS NOT NULL AND lot_id NOT IN (SELECT lot_id FROM inventory_lots WHERE lot_id IS NOT NULL)) AS failed FROM bid_audit_log
  UNION ALL SELECT 'entered_bids' AS table_name, 'lot' AS check_name, count(*) AS rows, count(*) FILTER (lot_id IS NOT NULL AND lot_id NOT IN (SELECT lot_id FROM inventory_lots WHERE lot_id IS NOT NULL)) AS failed FROM entered_bids
  UNION ALL SELECT 'lot_awards' AS table_name, 'lot' AS check_name, count(*) AS rows, count(*) FILTER (lot_id IS NOT NULL AND lot_id NOT IN (SELECT lot_id FROM inventory_lots WHERE lot_id IS NOT NULL)) AS failed FROM lot_awards
  UNION ALL SELECT 'tracking_events' AS table_name, 'programme' AS check_name, count(*) AS rows, count(*) FILTER (program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM house_list WHERE program_id IS NOT NULL)) AS failed FROM tracking_events
  UNION ALL SELECT 'tracking_clicks' AS table_name, 'programme' AS check_name, count(*) AS rows, count(*) FILTER (program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM house_list WHERE program_id IS NOT NULL)) AS failed FROM tracking_clicks
  UNION ALL SELECT 'tracking_events', 'bid_value', count(*), count(*) FILTER (value IS NULL OR NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[0-9]+(\.0+)?')) FROM tracking_events WHERE category = 'bid' AND action = 'placed'
  UNION ALL SELECT 'auction_sessions', 'end_date', count(*), count(*) FILTER (end_date IS NULL OR end_date < start_date) FROM auction_sessions
  UNION ALL SELECT 'entered_bids', 'bid_time', count(*), count(*) FILTER (bid_time IS NULL) FROM entered_bids
  UNION ALL SELECT 'lot_awards', 'winning_bid', count(*), count(*) FILTER (winning_bid_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entered_bids e WHERE e.entered_bid_id = a.winning_bid_id AND e.lot_id = a.lot_id)) FROM lot_awards a
)
SELECT * FROM checks
