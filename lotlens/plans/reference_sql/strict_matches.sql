-- strict_matches
SELECT t.lot_id, t.value, t.event_ts, t.session_id, t.source, s.ledger_id, s.user_id, s.bid_type, s.gap AS gap_seconds
FROM tracked t JOIN strict_pick s ON t.lot_id = s.lot_id AND t.value = s.value AND t.event_ts = s.event_ts
