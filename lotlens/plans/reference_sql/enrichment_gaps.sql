-- enrichment_gaps
SELECT count(*) AS rows, count(*) FILTER (WHERE lot_id IS NULL) AS null_lot,
  count(*) FILTER (WHERE lot_id IS NOT NULL AND house_id IS NULL) AS no_catalog,
  count(*) FILTER (WHERE house_name IS NULL) AS no_house, count(*) FILTER (WHERE value IS NULL) AS unparsed_value
FROM clean_bids
