-- needs: reviews catalog requests
SELECT request_id, asin, count(DISTINCT seed) AS seeds_listing FROM (
  SELECT s.request_id, s.seed, unnest(r.related) AS asin
  FROM request_seeds s JOIN related r ON r.asin = s.seed) GROUP BY request_id, asin
