-- channel_category_mix
SELECT COALESCE(b.category_name, w.category_name) AS category_name, COALESCE(b.channel, w.channel) AS channel,
  COALESCE(b.bids, 0) AS bids, COALESCE(b.bidders, 0) AS bidders, CAST(COALESCE(w.winning_value, 0) AS BIGINT) AS winning_value
FROM (SELECT category_name, channel, count(*) AS bids, count(DISTINCT user_id) AS bidders FROM rep_attributed GROUP BY ALL) b
FULL JOIN (SELECT category_name, channel, sum(hammer) AS winning_value FROM rep_settled WHERE winning_sign = 'win' GROUP BY ALL) w
  ON b.category_name IS NOT DISTINCT FROM w.category_name AND b.channel = w.channel
