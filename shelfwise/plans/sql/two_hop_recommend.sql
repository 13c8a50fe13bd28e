-- needs: reviews catalog requests
SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY hops, score DESC, asin) AS INTEGER) AS rank,
  asin, hops, score
FROM (SELECT h.request_id, h.asin, min(h.hops) AS hops, coalesce(any_value(s.score), 0.0) AS score
      FROM (SELECT request_id, asin, 1 AS hops FROM request_candidates
            UNION ALL
            SELECT c.request_id, unnest(r.related) AS asin, 2 AS hops
            FROM request_candidates c JOIN related r ON r.asin = c.asin) h
      LEFT JOIN scores s ON s.asin = h.asin GROUP BY h.request_id, h.asin)
