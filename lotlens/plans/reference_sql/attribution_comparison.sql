, touches AS (
  SELECT user_id, lot_id, source,
    row_number() OVER (PARTITION BY user_id, lot_id ORDER BY event_ts DESC NULLS LAST, value DESC NULLS LAST, ledger_id DESC NULLS LAST) AS from_last,
    row_number() OVER (PARTITION BY user_id ORDER BY event_ts NULLS LAST, lot_id, value NULLS FIRST, ledger_id NULLS FIRST) AS from_first
  FROM attributed_bids WHERE user_id IS NOT NULL
),
wins AS (
  SELECT s.lot_id, s.hammer, s.attribution AS first_touch, s.source AS own_source,
    CASE WHEN s.user_id IS NULL THEN s.source ELSE l.source END AS last_touch, CASE WHEN s.user_id IS NULL THEN s.source ELSE f.source END AS first_ever
  FROM rep_settled s LEFT JOIN touches l ON l.user_id = s.user_id AND l.lot_id = s.lot_id AND l.from_last = 1
  LEFT JOIN touches f ON f.user_id = s.user_id AND f.from_first = 1 WHERE winning_sign = 'win'
),
credited AS (
  SELECT 'first_touch' AS rule, first_touch AS channel, lot_id, hammer FROM wins UNION ALL SELECT 'own_source', own_source, lot_id, hammer FROM wins
  UNION ALL SELECT 'last_touch', last_touch, lot_id, hammer FROM wins UNION ALL SELECT 'first_ever', first_ever, lot_id, hammer FROM wins
),
summed AS (
  SELECT rule, COALESCE(channel, 'uncertain') AS channel, count(DISTINCT lot_id) AS winning_lots, CAST(COALESCE(sum(hammer), 0) AS BIGINT) AS winning_value
  FROM credited GROUP BY ALL
)
SELECT *, winning_value / NULLIF(sum(winning_value) OVER (PARTITION BY rule), 0) AS share FROM summed
