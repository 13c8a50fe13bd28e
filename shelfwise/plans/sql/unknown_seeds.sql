-- needs: reviews catalog requests
SELECT s.request_id, s.seed AS asin,
  EXISTS (SELECT 1 FROM records r WHERE r.asin = upper(trim(s.seed))) AS close_match
FROM request_seeds s WHERE s.seed NOT IN (SELECT asin FROM records)
