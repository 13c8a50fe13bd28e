-- needs: reviews
SELECT p.file, min(p.ingested_at) AS ingested_at, count(*) AS lines,
  count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE reject_reason IS NULL AND isfinite(overall_raw)) AS rated,
  count(DISTINCT asin) FILTER (WHERE reject_reason IS NULL) AS products
FROM review_parsed p GROUP BY p.file
