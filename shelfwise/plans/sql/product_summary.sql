-- needs: reviews catalog
SELECT k.asin, coalesce(c.review_count, 0) AS review_count,
  CAST(printf('%.2f', t.total / t.n) AS DOUBLE) AS average_rating, s.score, m.title,
  k.asin IN (SELECT asin FROM records) AS in_catalog, k.asin IN (SELECT asin FROM related) AS has_related
FROM (SELECT asin FROM reviews UNION SELECT asin FROM records) k
LEFT JOIN (SELECT asin, count(*) AS review_count FROM reviews GROUP BY asin) c ON c.asin = k.asin
LEFT JOIN rating_totals t ON t.asin = k.asin
LEFT JOIN scores s ON s.asin = k.asin
LEFT JOIN metadata m ON m.asin = k.asin
