-- needs: reviews catalog
WITH products AS (
  SELECT reviewer_id, asin, min(unix_time) AS day FROM reviews
  WHERE reviewer_id IS NOT NULL AND unix_time IS NOT NULL GROUP BY reviewer_id, asin
),
placed AS (
  SELECT reviewer_id, asin, count(*) OVER (PARTITION BY reviewer_id) AS products,
         row_number() OVER (PARTITION BY reviewer_id ORDER BY day DESC, asin DESC) AS back
  FROM products
),
listed AS (
  SELECT DISTINCT p.reviewer_id, unnest(r.related) AS asin FROM placed p JOIN related r ON r.asin = p.asin WHERE p.back > 1
),
ranks AS (
  SELECT l.reviewer_id, l.asin,
         row_number() OVER (PARTITION BY l.reviewer_id ORDER BY coalesce(s.score, 0.0) DESC, l.asin ASC) AS rank
  FROM listed l LEFT JOIN scores s ON s.asin = l.asin
)
SELECT p.reviewer_id, p.asin, p.products - 1 AS seeds, count(r.asin) AS candidates,
       max(CASE WHEN r.asin = p.asin THEN r.rank END) AS hidden_rank
FROM placed p LEFT JOIN ranks r ON r.reviewer_id = p.reviewer_id
WHERE p.back = 1 AND p.products > 1 GROUP BY p.reviewer_id, p.asin, p.products
