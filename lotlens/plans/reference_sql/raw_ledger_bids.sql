-- raw_ledger_bids
SELECT * FROM raw_ledger_bids
