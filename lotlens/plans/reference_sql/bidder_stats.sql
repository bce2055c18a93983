-- bidder_stats
SELECT channel, count(*) AS bids, count(DISTINCT user_id) AS bidders,
  CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS avg_bids_per_user
FROM rep_attributed GROUP BY channel
