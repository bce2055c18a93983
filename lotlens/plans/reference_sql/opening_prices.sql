-- opening_prices
SELECT lot_id, opening_price, log_rows FROM opening
