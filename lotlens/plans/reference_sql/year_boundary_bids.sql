-- year_boundary_bids
SELECT strftime(bid_time AT TIME ZONE 'UTC', '%Y-%m') AS bid_month, strftime(end_date AT TIME ZONE 'UTC', '%Y-%m') AS end_month,
  count(*) AS bids, count(DISTINCT user_id) AS users, CAST(sum(bid_amount) AS BIGINT) AS amount
FROM raw_ledger_bids WHERE strftime(bid_time AT TIME ZONE 'UTC', '%Y-%m') <> strftime(end_date AT TIME ZONE 'UTC', '%Y-%m')
GROUP BY 1, 2
