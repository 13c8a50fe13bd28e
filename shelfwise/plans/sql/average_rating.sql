-- needs: reviews
SELECT asin, CAST(printf('%.2f', total / n) AS DOUBLE) AS average_rating FROM rating_totals
