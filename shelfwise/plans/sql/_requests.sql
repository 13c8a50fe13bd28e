request_seeds AS (
  SELECT DISTINCT request_id, asin AS seed FROM seed_requests WHERE asin IS NOT NULL
),
request_candidates AS (
  SELECT DISTINCT request_id, asin FROM (
    SELECT s.request_id, unnest(r.related) AS asin
    FROM request_seeds s JOIN related r ON r.asin = s.seed)
),
ranked AS (
  SELECT c.request_id,
         CAST(row_number() OVER (PARTITION BY c.request_id
                                 ORDER BY coalesce(s.score, 0.0) DESC, c.asin ASC) AS INTEGER) AS rank,
         c.asin, coalesce(s.score, 0.0) AS score, coalesce(m.title, '') AS title
  FROM request_candidates c
  LEFT JOIN scores s ON s.asin = c.asin
  LEFT JOIN metadata m ON m.asin = c.asin
)
