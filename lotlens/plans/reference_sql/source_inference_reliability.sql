-- source_inference_reliability
, known AS (
  SELECT user_id, source, event_ts, lot_id, value FROM reconciled
  WHERE is_matched AND user_id IS NOT NULL AND source IS NOT NULL
),
guesses AS (
  SELECT k.lot_id, k.value, k.source, count(o.user_id) AS other_bids,
    CASE WHEN count(*) FILTER (WHERE o.source = 'aggregator') > count(*) FILTER (WHERE o.source = 'other') THEN 'aggregator'
         WHEN count(*) FILTER (WHERE o.source = 'other') > count(*) FILTER (WHERE o.source = 'aggregator') THEN 'other'
         ELSE first(o.source ORDER BY o.event_ts, o.lot_id, o.value) END AS guess
  FROM known k LEFT JOIN known o ON o.user_id = k.user_id AND (o.lot_id, o.value) <> (k.lot_id, k.value)
  GROUP BY k.lot_id, k.value, k.source
)
SELECT source, other_bids, count(*) AS bids, count(*) FILTER (WHERE guess = source) AS right_guesses
FROM guesses GROUP BY source, other_bids
