-- needs: reviews catalog
SELECT r.asin, coalesce(x.recommended, []) AS recommended
FROM related r LEFT JOIN (
  SELECT owner AS asin, list({'asin': id, 'score': sc} ORDER BY sc DESC, id) AS recommended
  FROM (SELECT DISTINCT e.owner, e.id, coalesce(s.score, 0.0) AS sc
        FROM (SELECT asin AS owner, unnest(related) AS id FROM related) e LEFT JOIN scores s ON s.asin = e.id)
  GROUP BY owner) x ON x.asin = r.asin
