-- needs: reviews catalog
SELECT CAST(row_number() OVER (ORDER BY coalesce(s.score, 0.0) DESC, c.asin) AS INTEGER) AS rank,
  c.asin, coalesce(s.score, 0.0) AS score, coalesce(m.title, '') AS title
FROM (SELECT DISTINCT unnest(r.related) AS asin FROM related r
      WHERE r.asin IN (SELECT asin FROM seed_requests WHERE asin IS NOT NULL)) c
LEFT JOIN scores s ON s.asin = c.asin LEFT JOIN metadata m ON m.asin = c.asin
