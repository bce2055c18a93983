-- lot_prices
SELECT * FROM lot_prices
