-- settled_bids
SELECT * FROM settled_bids
