WITH web AS (
  SELECT e.entered_bid_id, e.lot_id, CAST(CAST(e.amount AS BIGINT) AS VARCHAR) AS amount_text, s.house_id
  FROM entered_bids e JOIN inventory_lots i ON e.lot_id = i.lot_id JOIN auction_sessions s ON i.auction_id = s.auction_id
  WHERE e.bid_type IN ('web', 'auto') AND e.bid_time IS NOT NULL
), seen AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(split_part(url, '?', 1), '[0-9]+$')
         THEN TRY_CAST(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1) AS BIGINT) END AS lot_id,
    regexp_replace(value, '^\s+|\s+$', '', 'g') AS amount_text
  FROM tracking_events WHERE category = 'bid' AND action = 'placed'
)
SELECT w.house_id, count(*) AS web_bids,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen s WHERE s.lot_id = w.lot_id AND s.amount_text = w.amount_text)) AS tracked_bids,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen s WHERE s.lot_id = w.lot_id AND s.amount_text = w.amount_text)) AS DOUBLE) / count(*) AS coverage
FROM web w GROUP BY w.house_id
