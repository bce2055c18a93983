-- attributed_bids
SELECT * FROM attributed_bids
