-- unmatched_tracked_bids
SELECT t.lot_id, t.value, t.event_ts, t.session_id, t.source, t.url, t.hammer FROM tracked t
WHERE NOT EXISTS (SELECT 1 FROM raw_ledger_bids l WHERE l.lot_id = t.lot_id AND l.bid_amount = t.value)
