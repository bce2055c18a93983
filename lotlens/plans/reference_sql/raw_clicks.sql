-- raw_clicks
SELECT * FROM raw_clicks
