-- tiered_settled_bids
SELECT s.lot_id, s.user_id, s.attribution, s.hammer, s.end_date, s.month, s.category_name, s.session_id, s.source,
  s.winning_sign, s.value, s.opening_price, t.price_tier, t.tier_order, t.tier_range, t.lot_price, t.p50, t.p80
FROM settled_bids s LEFT JOIN lot_price_tiers t ON s.lot_id = t.lot_id
