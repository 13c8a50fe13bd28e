-- needs: reviews catalog
SELECT asin, title FROM metadata WHERE asin NOT IN (SELECT asin FROM reviews)
