-- winner_stats
SELECT channel,
  count(DISTINCT CASE WHEN winning_sign = 'win' THEN user_id END) AS winners,
  count(DISTINCT CASE WHEN winning_sign = 'win' THEN lot_id END) AS total_winning_lots,
  CAST(COALESCE(sum(CASE WHEN winning_sign = 'win' THEN hammer END), 0) AS BIGINT) AS total_winning_value,
  COALESCE(sum(CASE WHEN winning_sign = 'win' THEN premium END), 0) AS buyerspremium,
  COALESCE(sum(CASE WHEN winning_sign = 'win' THEN commission END), 0) AS currentcommission,
  COALESCE(sum(CASE WHEN winning_sign = 'win' THEN premium + commission END), 0) AS total_commission
FROM rep_settled GROUP BY channel
