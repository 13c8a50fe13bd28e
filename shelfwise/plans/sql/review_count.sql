-- needs: reviews
SELECT asin, count(*) AS review_count FROM reviews GROUP BY asin
