-- needs: reviews catalog requests
SELECT g.request_id, g.seeds,
  coalesce(k.known_seeds, 0) AS known_seeds, coalesce(k.listed, 0) AS listed, coalesce(c.candidates, 0) AS candidates
FROM (SELECT request_id, count(DISTINCT asin) AS seeds FROM seed_requests GROUP BY request_id) g
LEFT JOIN (SELECT s.request_id, count(*) AS known_seeds, sum(len(r.related)) AS listed
           FROM request_seeds s JOIN related r ON r.asin = s.seed GROUP BY s.request_id) k ON k.request_id = g.request_id
LEFT JOIN (SELECT request_id, count(*) AS candidates FROM request_candidates GROUP BY request_id) c ON c.request_id = g.request_id
