-- lot_bids
SELECT * FROM lot_bids
