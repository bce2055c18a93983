-- raw_tracked_bids
SELECT * FROM raw_tracked_bids
