-- catalog_lots
SELECT * FROM catalog_lots
