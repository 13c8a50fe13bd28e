-- needs: reviews catalog
SELECT k.asin, s.score, r.related, m.title, m.imgUrl,
  (s.asin IS NOT NULL OR r.asin IS NOT NULL OR m.asin IS NOT NULL) AS found
FROM (SELECT DISTINCT asin FROM seed_requests WHERE asin IS NOT NULL) k
LEFT JOIN scores s ON s.asin = k.asin LEFT JOIN related r ON r.asin = k.asin LEFT JOIN metadata m ON m.asin = k.asin
