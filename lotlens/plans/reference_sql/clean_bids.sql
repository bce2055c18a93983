-- clean_bids
SELECT * FROM clean_bids
