-- needs: reviews catalog requests
SELECT request_id, rank, asin, score, title FROM ranked
