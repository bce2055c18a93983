, clicked AS (
  SELECT COALESCE(dimension1, 'uncertain') AS placement, click_ts,
    TRY_CAST(NULLIF(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1), '') AS BIGINT) AS lot_id, strftime(click_ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM raw_clicks
),
focal AS (
  SELECT 'bid' AS kind, lot_id, event_ts, month, user_id, hammer FROM rep_attributed WHERE attribution = 'aggregator'
  UNION ALL SELECT 'win', lot_id, event_ts, month, user_id, hammer FROM rep_settled WHERE attribution = 'aggregator' AND winning_sign = 'win'
),
credited AS (
  SELECT *, COALESCE((SELECT c.placement FROM clicked c WHERE c.lot_id = f.lot_id AND c.click_ts <= f.event_ts ORDER BY click_ts DESC, placement LIMIT 1), 'no click') AS placement
  FROM focal f
  UNION ALL SELECT 'click', lot_id, click_ts, month, NULL, NULL, placement FROM clicked WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07')
)
SELECT placement, count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'bid') AS bids, count(DISTINCT user_id) FILTER (kind = 'bid') AS bidders,
  count(DISTINCT lot_id) FILTER (kind = 'win') AS winning_lots, CAST(COALESCE(sum(hammer) FILTER (kind = 'win'), 0) AS BIGINT) AS winning_value
FROM credited GROUP BY placement
