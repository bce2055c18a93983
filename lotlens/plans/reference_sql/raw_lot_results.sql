-- raw_lot_results
SELECT * FROM raw_lot_results
