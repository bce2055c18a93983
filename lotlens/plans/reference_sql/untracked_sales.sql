-- untracked_sales
SELECT lot_id, month, hammer, value, ledger_id, user_id, house_id, is_client, currency, category_name, source,
  session_id, event_ts, bid_type, is_matched, match_type FROM reconciled WHERE match_type = 'winning'
