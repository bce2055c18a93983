-- match_quality_by_month
SELECT month, match_type, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM attributed_bids GROUP BY month, match_type
