-- Shared pipeline stages for the reference queries (DuckDB), for house 4410.
-- Written independently of the Spark code, in the window-and-join style of plain SQL.
WITH
tb_base AS (
  SELECT *,
    CASE WHEN regexp_matches(split_part(url, '?', 1), '[0-9]+$')
         THEN TRY_CAST(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1) AS BIGINT) END AS url_lot_id
  FROM tracking_events
  WHERE program_id = '4410' AND category = 'bid' AND action = 'placed'
    AND event_ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND value IS NOT NULL AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
),
raw_tracked_bids AS (
  SELECT program_id, COALESCE(url_lot_id, MIN(url_lot_id) OVER (PARTITION BY label)) AS lot_id,
         url, category, action, label, value, currency, source, session_id, event_ts
  FROM tb_base
),
cat_pool AS (
  SELECT a.listing_id, 'archive' AS store, a.title, regexp_extract(a.url, '([^/]*)$', 1) AS lot_key, a.url,
         a.house_id, a.category_id, c.name AS category_name, a.created, a.updated, 0 AS store_rank
  FROM catalog_archive a LEFT JOIN catalog_categories c ON a.category_id = c.category_id
  WHERE a.house_id = 4410 AND a.created >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND a.created < TIMESTAMPTZ '2025-06-01 00:00:00+00'
  UNION ALL
  SELECT l.listing_id, 'live' AS store, l.title, regexp_extract(l.url, '([^/]*)$', 1) AS lot_key, l.url,
         l.house_id, l.category_id, c.name AS category_name, l.created, l.updated, 1 AS store_rank
  FROM catalog_live l LEFT JOIN catalog_categories c ON l.category_id = c.category_id
  WHERE l.house_id = 4410 AND l.created >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND l.created < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
catalog_lots AS (
  SELECT listing_id, store, title, lot_key, url, house_id, category_id, category_name, created, updated
  FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_key
      ORDER BY created DESC, updated DESC NULLS LAST, listing_id DESC, store_rank DESC) AS rn
    FROM cat_pool
  ) WHERE rn = 1
),
opening AS (
  SELECT lot_id, MIN(current_high_bid) AS opening_price, COUNT(*) AS log_rows
  FROM bid_audit_log WHERE current_high_bid IS NOT NULL GROUP BY lot_id
),
raw_lot_results AS (
  SELECT s.auction_id, s.start_date, s.end_date, strftime(s.end_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
         i.lot_id, u.name AS house_category, i.end_date AS lot_end_date,
         CAST(w.amount AS BIGINT) AS hammer,
         CASE WHEN w.amount IS NOT NULL THEN CAST(ROUND(COALESCE(o.opening_price, w.amount), 0) AS BIGINT) END AS opening_price,
         w.winning_bid_id, w.winner_user_id AS winner_id,
         CAST(w.amount * w.buyers_premium_pct AS DOUBLE) / 100 AS premium,
         CAST(w.current_commission AS DOUBLE) AS commission
  FROM inventory_lots i
  JOIN auction_sessions s ON i.auction_id = s.auction_id
  LEFT JOIN unified_categories u ON i.category_id = u.category_id
  LEFT JOIN lot_awards w ON i.lot_id = w.lot_id
  LEFT JOIN opening o ON i.lot_id = o.lot_id
  WHERE s.house_id = 4410 AND s.end_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND s.end_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
raw_ledger_bids AS (
  SELECT s.auction_id, s.end_date, e.lot_id, e.entered_bid_id AS ledger_id, e.web_user_id AS user_id,
         CAST(e.amount AS BIGINT) AS bid_amount, e.bid_time, e.bid_type
  FROM entered_bids e
  JOIN inventory_lots i ON e.lot_id = i.lot_id
  JOIN auction_sessions s ON i.auction_id = s.auction_id
  WHERE e.bid_time IS NOT NULL AND s.house_id = 4410
    AND s.end_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND s.end_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
tb_amount AS (
  SELECT program_id, lot_id, url,
    CASE WHEN regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.0*)?$')
         THEN TRY_CAST(regexp_extract(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS value,
    currency, source, session_id, event_ts
  FROM raw_tracked_bids
),
clean_bids AS (
  SELECT b.program_id, c.house_id, h.house_name, h.is_client, b.lot_id, b.url, c.category_name, b.value,
         b.currency, b.source, b.session_id, b.event_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_id, value
      ORDER BY event_ts, session_id NULLS FIRST, source NULLS FIRST, url NULLS FIRST) AS rn
    FROM tb_amount
  ) b
  LEFT JOIN catalog_lots c ON CAST(b.lot_id AS VARCHAR) = c.lot_key
  LEFT JOIN house_list h ON TRY_CAST(b.program_id AS BIGINT) = h.house_id
  WHERE b.rn = 1
),
lot_bids AS (
  SELECT r.*, cb.house_id, cb.is_client, cb.url, cb.category_name, cb.value, cb.currency, cb.source,
         cb.session_id, cb.event_ts
  FROM raw_lot_results r LEFT JOIN clean_bids cb ON r.lot_id = cb.lot_id
  WHERE cb.session_id IS NOT NULL OR r.hammer IS NOT NULL
),
tracked AS (SELECT * FROM lot_bids WHERE url IS NOT NULL),
cand AS (
  SELECT t.lot_id, t.value, t.event_ts, l.ledger_id, l.user_id, l.bid_type,
         (epoch_us(t.event_ts) // 1000000) - (epoch_us(l.bid_time) // 1000000) AS gap
  FROM tracked t JOIN raw_ledger_bids l ON t.lot_id = l.lot_id AND t.value = l.bid_amount
),
strict_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_id, value, event_ts ORDER BY CAST(ledger_id AS VARCHAR)) AS rn
    FROM cand WHERE abs(gap) <= 1
  ) WHERE rn = 1
),
relaxed_pick AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.lot_id, c.value, c.event_ts
      ORDER BY abs(c.gap), CAST(c.ledger_id AS VARCHAR)) AS rn
    FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM strict_pick s
                      WHERE s.lot_id = c.lot_id AND s.value = c.value AND s.event_ts = c.event_ts)
  ) WHERE rn = 1
),
reconciled AS (
  SELECT t.*, s.ledger_id, s.user_id, s.bid_type, TRUE AS is_matched, 'strict' AS match_type
  FROM tracked t JOIN strict_pick s ON t.lot_id = s.lot_id AND t.value = s.value AND t.event_ts = s.event_ts
  UNION ALL BY NAME
  SELECT t.*, p.ledger_id, p.user_id, p.bid_type, TRUE AS is_matched, 'relaxed' AS match_type
  FROM tracked t JOIN relaxed_pick p ON t.lot_id = p.lot_id AND t.value = p.value AND t.event_ts = p.event_ts
  UNION ALL BY NAME
  SELECT t.*, CAST(NULL AS BIGINT) AS ledger_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS bid_type,
         FALSE AS is_matched, 'unmatched' AS match_type
  FROM tracked t
  WHERE NOT EXISTS (SELECT 1 FROM raw_ledger_bids l WHERE l.lot_id = t.lot_id AND l.bid_amount = t.value)
  UNION ALL BY NAME
  SELECT b.* REPLACE (b.hammer AS value, CAST(4410 AS BIGINT) AS house_id, TRUE AS is_client, 'SEK' AS currency,
                      CAST(NULL AS VARCHAR) AS source, CAST(NULL AS BIGINT) AS session_id,
                      CAST(NULL AS TIMESTAMPTZ) AS event_ts),
         b.winning_bid_id AS ledger_id, b.winner_id AS user_id, CAST(NULL AS VARCHAR) AS bid_type,
         FALSE AS is_matched, 'winning' AS match_type
  FROM lot_bids b WHERE b.url IS NULL
),
majority AS (
  SELECT user_id,
         count(*) FILTER (WHERE source = 'aggregator') AS n_focal,
         count(*) FILTER (WHERE source = 'other') AS n_other,
         CASE WHEN count(*) FILTER (WHERE source = 'aggregator') > count(*) FILTER (WHERE source = 'other') THEN 'aggregator'
              WHEN count(*) FILTER (WHERE source = 'other') > count(*) FILTER (WHERE source = 'aggregator') THEN 'other'
              ELSE first(source ORDER BY event_ts, lot_id, value) END AS inferred_source
  FROM reconciled
  WHERE is_matched AND user_id IS NOT NULL AND source IS NOT NULL
  GROUP BY user_id
),
imputed AS (
  SELECT r.* REPLACE (COALESCE(r.source, CASE WHEN r.user_id IS NOT NULL THEN m.inferred_source END) AS source)
  FROM reconciled r LEFT JOIN majority m ON r.user_id = m.user_id
),
first_sources AS (
  SELECT lot_id, user_id,
         first(source ORDER BY event_ts NULLS FIRST, value NULLS FIRST, ledger_id NULLS FIRST) AS first_source
  FROM imputed WHERE user_id IS NOT NULL GROUP BY lot_id, user_id
),
attributed_bids AS (
  SELECT i.auction_id, i.start_date, i.end_date, i.month, i.lot_id, i.house_category, i.winning_bid_id, i.winner_id,
         i.hammer, i.opening_price, i.premium, i.commission, i.house_id, i.is_client, i.url, i.category_name,
         i.value, i.currency, i.source, i.session_id, i.event_ts, i.ledger_id, i.user_id, i.bid_type,
         i.is_matched, i.match_type,
         CASE WHEN f.first_source = 'aggregator' THEN 'aggregator' ELSE i.source END AS attribution
  FROM imputed i LEFT JOIN first_sources f ON i.lot_id = f.lot_id AND i.user_id = f.user_id
),
sold AS (SELECT * FROM attributed_bids WHERE hammer IS NOT NULL),
rule_one AS (
  SELECT lot_id, COALESCE(bool_or(ledger_id = winning_bid_id), FALSE) AS has_rule_one FROM sold GROUP BY lot_id
),
signed AS (
  SELECT s.*,
    CASE WHEN r.has_rule_one THEN (CASE WHEN s.ledger_id = s.winning_bid_id THEN 'win' ELSE 'not_win' END)
         WHEN s.value >= s.hammer THEN 'win' ELSE 'not_win' END AS winning_sign
  FROM sold s JOIN rule_one r ON s.lot_id = r.lot_id
),
one_win AS (
  SELECT * EXCLUDE (wr) FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_id, user_id, winning_sign
      ORDER BY value NULLS FIRST, event_ts NULLS FIRST, ledger_id NULLS FIRST) AS wr
    FROM signed
  ) WHERE winning_sign = 'not_win' OR wr = 1
),
valued AS (
  SELECT * REPLACE (CASE WHEN winning_sign = 'win' THEN hammer ELSE value END AS value)
  FROM one_win
  WHERE NOT (user_id IS NULL AND winning_sign = 'not_win' AND value > hammer)
),
needs_synthetic AS (
  SELECT lot_id FROM valued GROUP BY lot_id
  HAVING count(*) FILTER (WHERE winning_sign = 'win') = 0 AND max(value) < max(hammer)
),
synthetic AS (
  SELECT v.* EXCLUDE (rn) REPLACE (
           CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS BIGINT) AS session_id,
           CAST(NULL AS TIMESTAMPTZ) AS event_ts, v.winning_bid_id AS ledger_id, v.winner_id AS user_id,
           CAST(NULL AS VARCHAR) AS bid_type, FALSE AS is_matched, 'synthetic' AS match_type,
           CAST(NULL AS VARCHAR) AS attribution, 'win' AS winning_sign, v.hammer AS value)
  FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_id
      ORDER BY value DESC NULLS LAST, event_ts NULLS FIRST, ledger_id NULLS FIRST) AS rn
    FROM valued WHERE lot_id IN (SELECT lot_id FROM needs_synthetic)
  ) v WHERE rn = 1
),
settled_all AS (SELECT * FROM valued UNION ALL BY NAME SELECT * FROM synthetic),
settled_bids AS (
  SELECT lot_id, month, end_date, winning_bid_id, winner_id, hammer, opening_price, premium, commission,
         CASE WHEN winning_sign = 'win' THEN premium + commission END AS total_commission,
         CASE WHEN winning_sign = 'win' THEN CAST(ROUND(CAST(hammer AS DECIMAL(20, 0)) * 0.015, 2) AS DOUBLE) END AS ah_commission,
         url, category_name, value, currency, source, attribution, session_id, event_ts, ledger_id, user_id,
         bid_type, is_matched, match_type, winning_sign
  FROM settled_all
),
lot_prices AS (
  SELECT lot_id, COALESCE(max(hammer), max(value)) AS lot_price FROM attributed_bids GROUP BY lot_id
),
ranked_prices AS (
  SELECT lot_price, count(*) OVER () AS n, row_number() OVER (ORDER BY lot_price) AS rk
  FROM lot_prices WHERE lot_price IS NOT NULL
),
tier_thresholds AS (
  SELECT min(lot_price) FILTER (WHERE 2 * rk >= n) AS p50,
         min(lot_price) FILTER (WHERE 5 * rk >= 4 * n) AS p80,
         min(lot_price) AS min_price, max(lot_price) AS max_price
  FROM ranked_prices
),
lot_price_tiers AS (
  SELECT p.lot_id, p.lot_price,
    CASE WHEN p.lot_price < t.p50 THEN 'Low' WHEN p.lot_price < t.p80 THEN 'Mid' ELSE 'High' END AS price_tier,
    CAST(CASE WHEN p.lot_price < t.p50 THEN 1 WHEN p.lot_price < t.p80 THEN 2 ELSE 3 END AS INTEGER) AS tier_order,
    CASE WHEN p.lot_price < t.p50 THEN CAST(t.min_price AS VARCHAR) || ' - ' || CAST(t.p50 AS VARCHAR)
         WHEN p.lot_price < t.p80 THEN CAST(t.p50 AS VARCHAR) || ' - ' || CAST(t.p80 AS VARCHAR)
         ELSE CAST(t.p80 AS VARCHAR) || ' - ' || CAST(t.max_price AS VARCHAR) END AS tier_range,
    CASE WHEN p.lot_price < t.p50 THEN 'Bottom 50%' WHEN p.lot_price < t.p80 THEN '50% – 80%' ELSE 'Top 20%' END AS percentile_range,
    t.p50, t.p80
  FROM lot_prices p CROSS JOIN tier_thresholds t
),
raw_clicks AS (
  SELECT program_id, url, client_ip, dimension1, click_ts FROM tracking_clicks
  WHERE program_id = '4410' AND click_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND click_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
raw_registrations AS (
  SELECT program_id, category, action, source, session_id, event_ts FROM tracking_events
  WHERE program_id = '4410' AND category = 'registration' AND action = 'completed'
    AND event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
rep_attributed AS (
  SELECT *, COALESCE(attribution, 'uncertain') AS channel FROM attributed_bids
  WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07')
),
rep_settled AS (
  SELECT *, COALESCE(attribution, 'uncertain') AS channel FROM settled_bids
  WHERE month BETWEEN '2025-01' AND '2025-12' AND month NOT IN ('2025-06', '2025-07')
)
