WITH bids AS (
  SELECT program_id, TRY_CAST(CASE WHEN program_id = '4410' THEN NULLIF(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1), '')
    WHEN contains(url, '/lot/') THEN NULLIF(regexp_extract(list_last(string_split(url, '/lot/')), '^([0-9]+)', 1), '') END AS BIGINT) AS lot_id
  FROM tracking_events WHERE category = 'bid' AND action = 'placed'
),
lots AS (SELECT lot_id, house_id AS lot_house FROM inventory_lots JOIN auction_sessions USING (auction_id))
SELECT h.program_id, h.house_id, count(b.program_id) AS bids,
  count(*) FILTER (b.program_id IS NOT NULL AND b.lot_id IS NULL) AS no_id,
  count(*) FILTER (lot_house = h.house_id) AS own_lots,
  count(*) FILTER (lot_house <> h.house_id) AS foreign_lots,
  count(*) FILTER (b.lot_id IS NOT NULL AND lot_house IS NULL) AS unknown_lots
FROM house_list h LEFT JOIN bids b USING (program_id) LEFT JOIN lots l ON l.lot_id = b.lot_id
WHERE h.is_client AND h.house_id IS NOT NULL GROUP BY ALL
