-- reconciled_bids
SELECT lot_id, month, hammer, value, source, session_id, event_ts, ledger_id, user_id, bid_type, is_matched, match_type FROM reconciled
