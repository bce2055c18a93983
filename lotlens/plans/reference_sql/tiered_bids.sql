-- tiered_bids
SELECT a.lot_id, a.user_id, a.attribution, a.hammer, a.end_date, a.month, a.category_name, a.session_id, a.source, a.currency,
  t.price_tier, t.tier_order, t.tier_range, t.lot_price, t.p50, t.p80
FROM attributed_bids a LEFT JOIN lot_price_tiers t ON a.lot_id = t.lot_id
