-- needs: reviews catalog
SELECT k.asin, c.review_count,
  CAST(printf('%.2f', t.total / t.n) AS DOUBLE) AS average_rating, s.score, r.related, m.title, m.imgUrl
FROM (SELECT asin FROM reviews UNION SELECT asin FROM related UNION SELECT asin FROM metadata) k
LEFT JOIN (SELECT asin, count(*) AS review_count FROM reviews GROUP BY asin) c ON c.asin = k.asin
LEFT JOIN rating_totals t ON t.asin = k.asin LEFT JOIN scores s ON s.asin = k.asin
LEFT JOIN related r ON r.asin = k.asin LEFT JOIN metadata m ON m.asin = k.asin
