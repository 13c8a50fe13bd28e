-- needs: reviews catalog
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s.asin) AS INTEGER) AS rank, s.asin, s.score,
  coalesce(m.title, '') AS title, (SELECT count(*) FROM reviews r WHERE r.asin = s.asin) AS review_count
FROM scores s LEFT JOIN metadata m ON m.asin = s.asin
ORDER BY s.score DESC, s.asin LIMIT 100
