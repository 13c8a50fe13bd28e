-- needs: reviews
SELECT asin, score FROM scores
