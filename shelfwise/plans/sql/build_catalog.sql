-- needs: reviews catalog
SELECT 'product_scores' AS "table", count(*) AS rows FROM scores
UNION ALL SELECT 'related_products', count(*) FROM related
UNION ALL SELECT 'product_metadata', count(*) FROM metadata
