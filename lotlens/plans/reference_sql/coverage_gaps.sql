-- coverage_gaps
SELECT r.month, count(DISTINCT r.lot_id) AS sold_lots,
  count(DISTINCT r.lot_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lot_bids b WHERE b.lot_id = r.lot_id AND b.url IS NOT NULL)) AS untracked_sold_lots,
  count(DISTINCT r.lot_id) FILTER (WHERE EXISTS (SELECT 1 FROM settled_bids s WHERE s.lot_id = r.lot_id AND s.match_type = 'synthetic')) AS synthetic_lots,
  count(DISTINCT r.lot_id) FILTER (WHERE r.winning_bid_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_ledger_bids l WHERE l.ledger_id = r.winning_bid_id)) AS no_ledger_winner_lots
FROM raw_lot_results r WHERE r.hammer IS NOT NULL GROUP BY r.month
