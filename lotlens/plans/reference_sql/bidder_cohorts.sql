, activity AS (
  SELECT user_id, month, attribution, event_ts, lot_id, value, ledger_id FROM attributed_bids WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, month, attribution, event_ts, lot_id, value, ledger_id FROM settled_bids WHERE match_type = 'synthetic' AND user_id IS NOT NULL
),
cohort AS (
  SELECT user_id, month AS cohort_month, COALESCE(attribution, 'uncertain') AS channel FROM activity
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY month, event_ts NULLS LAST, lot_id, value NULLS FIRST, ledger_id NULLS FIRST) = 1
),
sizes AS (SELECT cohort_month, channel, count(*) AS cohort_size FROM cohort GROUP BY ALL),
active AS (
  SELECT cohort_month, cohort.channel, month, count(DISTINCT user_id) AS active_users FROM activity JOIN cohort USING (user_id) GROUP BY ALL
),
won AS (
  SELECT cohort_month, cohort.channel, month, count(DISTINCT user_id) AS winners, sum(hammer) AS winning_value
  FROM settled_bids JOIN cohort USING (user_id) WHERE winning_sign = 'win' GROUP BY ALL
)
SELECT cohort_month, channel, CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since,
  cohort_size, active_users, COALESCE(winners, 0) AS winners, CAST(COALESCE(winning_value, 0) AS BIGINT) AS winning_value
FROM active JOIN sizes USING (cohort_month, channel) LEFT JOIN won USING (cohort_month, channel, month)
