-- channel_switching_users
SELECT user_id, count(DISTINCT attribution) AS n_channels,
  string_agg(DISTINCT attribution, ',' ORDER BY attribution) AS channels, count(DISTINCT lot_id) AS lots, count(*) AS rows
FROM attributed_bids WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT attribution) >= 2
