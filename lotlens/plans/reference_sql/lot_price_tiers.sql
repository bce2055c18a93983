-- lot_price_tiers
SELECT * FROM lot_price_tiers
