WITH pooled AS (
  SELECT house_id, url, category_id, created, 'archive' AS store FROM catalog_archive
  UNION ALL SELECT house_id, url, category_id, created, 'live' AS store FROM catalog_live
), keyed AS (
  SELECT *, CASE WHEN regexp_matches(split_part(url, '?', 1), '[0-9]+$')
               THEN TRY_CAST(regexp_extract(split_part(url, '?', 1), '([0-9]+)$', 1) AS BIGINT) END AS url_id
  FROM pooled
)
SELECT house_id, url_id, count(*) FILTER (WHERE store = 'archive') AS archive_rows,
  count(*) FILTER (WHERE store = 'live') AS live_rows, count(DISTINCT category_id) AS categories,
  min(created) AS first_created, max(created) AS last_created
FROM keyed WHERE url_id IS NOT NULL GROUP BY house_id, url_id HAVING count(*) >= 2
