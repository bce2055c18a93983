WITH c AS (SELECT program_id, CAST(click_ts AT TIME ZONE 'UTC' AS DATE) AS day, dimension1 FROM tracking_clicks)
SELECT program_id, day, count(*) AS clicks, count(DISTINCT dimension1) AS placements FROM c GROUP BY program_id, day
