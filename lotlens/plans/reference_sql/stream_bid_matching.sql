WITH bids AS (
  SELECT regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1) AS lot, regexp_replace(value, '^\s+|\s+$', '', 'g') AS amount,
    event_ts, session_id, source
  FROM tracking_events WHERE category = 'bid' AND action = 'placed'
),
pairs AS (
  SELECT e.*, b.event_ts, b.session_id, b.source,
    row_number() OVER (PARTITION BY e.entered_bid_id ORDER BY b.event_ts, b.session_id NULLS FIRST, b.source NULLS FIRST) AS place
  FROM entered_bids e JOIN bids b ON TRY_CAST(b.lot AS BIGINT) = e.lot_id
    AND regexp_full_match(b.amount, '[0-9]+(\.0*)?') AND TRY_CAST(b.amount AS DECIMAL(18, 2)) = e.amount
    AND abs(epoch(date_trunc('second', b.event_ts)) - epoch(date_trunc('second', e.bid_time))) <= 1
)
SELECT entered_bid_id, web_user_id, lot_id, amount, bid_time, bid_type, event_ts, session_id, source FROM pairs WHERE place = 1
