-- needs: exports
WITH seeds AS (SELECT DISTINCT request_id, asin AS seed FROM seed_requests WHERE asin IS NOT NULL),
cands AS (SELECT DISTINCT request_id, asin FROM (
  SELECT s.request_id, unnest(r.related) AS asin FROM seeds s JOIN legacy_related r ON r.asin = s.seed))
SELECT c.request_id,
  CAST(row_number() OVER (PARTITION BY c.request_id ORDER BY coalesce(l.legacy_score, 0.0) DESC, c.asin) AS INTEGER) AS rank,
  c.asin, coalesce(l.legacy_score, 0.0) AS score, coalesce(t.title, '') AS title
FROM cands c LEFT JOIN legacy_scores l ON l.asin = c.asin LEFT JOIN legacy_titles t ON t.asin = c.asin
