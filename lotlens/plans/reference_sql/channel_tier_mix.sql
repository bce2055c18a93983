-- channel_tier_mix
SELECT t.price_tier, COALESCE(s.attribution, 'uncertain') AS channel, count(*) AS rows,
  count(*) FILTER (WHERE s.winning_sign = 'win') AS win_rows,
  count(DISTINCT CASE WHEN s.winning_sign = 'win' THEN s.user_id END) AS winners,
  CAST(COALESCE(sum(CASE WHEN s.winning_sign = 'win' THEN s.value END), 0) AS BIGINT) AS winning_value
FROM settled_bids s LEFT JOIN lot_price_tiers t ON s.lot_id = t.lot_id GROUP BY 1, 2
