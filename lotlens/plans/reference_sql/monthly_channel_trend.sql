-- monthly_channel_trend
SELECT COALESCE(b.month, w.month) AS month, COALESCE(b.channel, w.channel) AS channel,
  COALESCE(b.bids, 0) AS bids, COALESCE(b.bidders, 0) AS bidders, COALESCE(w.winners, 0) AS winners,
  CAST(COALESCE(w.winning_value, 0) AS BIGINT) AS winning_value
FROM (SELECT month, COALESCE(attribution, 'uncertain') AS channel, count(*) AS bids, count(DISTINCT user_id) AS bidders
      FROM attributed_bids GROUP BY ALL) b
FULL JOIN (SELECT month, COALESCE(attribution, 'uncertain') AS channel, count(DISTINCT user_id) AS winners, sum(hammer) AS winning_value
      FROM settled_bids WHERE winning_sign = 'win' GROUP BY ALL) w
  ON b.month IS NOT DISTINCT FROM w.month AND b.channel = w.channel
