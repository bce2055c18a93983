-- top_winners_by_channel
SELECT channel, CAST(rank AS INTEGER) AS rank, user_id, winning_value, lots FROM (
  SELECT channel, user_id, CAST(sum(hammer) AS BIGINT) AS winning_value, count(DISTINCT lot_id) AS lots,
    row_number() OVER (PARTITION BY channel ORDER BY sum(hammer) DESC, user_id) AS rank
  FROM rep_settled WHERE winning_sign = 'win' AND user_id IS NOT NULL GROUP BY channel, user_id) WHERE rank <= 10
