-- needs: reviews catalog
WITH known AS (
  SELECT DISTINCT asin FROM records WHERE json_type(value, '$.asin') = 'VARCHAR' AND length(asin) = 10
),
given AS (
  SELECT asin FROM (SELECT asin FROM reviews UNION SELECT asin FROM seed_requests)
  WHERE asin IS NOT NULL AND asin NOT IN (FROM known)
),
fits AS (
  SELECT g.asin, k.asin AS product, 1 AS way FROM given g
  JOIN known k ON k.asin = translate(trim(g.asin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
  UNION ALL
  SELECT g.asin, k.asin, 2 FROM given g
  JOIN known k ON regexp_full_match(g.asin, '[0-9]{1,9}')
    AND (k.asin = lpad(g.asin, 10, '0') OR left(k.asin, 9) = lpad(g.asin, 9, '0'))
),
best AS (SELECT * FROM fits QUALIFY way = min(way) OVER (PARTITION BY asin))
SELECT b.asin, CASE WHEN count(DISTINCT product) = 1 THEN min(product) END AS product,
  (SELECT count(*) FROM reviews r WHERE r.asin = b.asin) AS reviews,
  (SELECT count(DISTINCT request_id) FROM seed_requests s WHERE s.asin = b.asin) AS requests
FROM best b GROUP BY b.asin
