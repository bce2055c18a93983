-- underbidders
SELECT a.channel, count(DISTINCT CASE WHEN a.user_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM rep_settled w WHERE w.user_id = a.user_id AND w.winning_sign = 'win') THEN a.user_id END) AS unique_underbidders
FROM rep_attributed a GROUP BY a.channel
