-- nearest_matches
SELECT t.lot_id, t.value, t.event_ts, t.session_id, t.source, p.ledger_id, p.user_id, p.bid_type, p.gap AS gap_seconds, 'relaxed' AS match_type
FROM tracked t JOIN relaxed_pick p ON t.lot_id = p.lot_id AND t.value = p.value AND t.event_ts = p.event_ts
