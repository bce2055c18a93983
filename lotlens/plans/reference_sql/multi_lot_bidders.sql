-- multi_lot_bidders
SELECT channel, count(*) AS users_bid_more_than_one_lot FROM (
  SELECT channel, user_id FROM rep_attributed WHERE user_id IS NOT NULL GROUP BY channel, user_id HAVING count(DISTINCT lot_id) > 1)
GROUP BY channel
