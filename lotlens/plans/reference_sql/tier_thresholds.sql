-- tier_thresholds
SELECT p50, p80, min_price, max_price FROM tier_thresholds
