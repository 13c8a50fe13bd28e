-- needs: reviews exports
SELECT coalesce(l.asin, s.asin) AS asin, l.legacy_score, s.score AS new_score, s.score - l.legacy_score AS diff
FROM legacy_scores l FULL OUTER JOIN scores s ON s.asin = l.asin
