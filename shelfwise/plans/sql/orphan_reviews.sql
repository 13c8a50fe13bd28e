-- needs: reviews catalog
SELECT asin, count(*) AS review_count FROM reviews WHERE asin NOT IN (SELECT asin FROM records) GROUP BY asin
