-- needs: catalog
SELECT asin, CAST(pos AS INTEGER) AS position,
  CASE WHEN pos <= blen THEN 'also_bought' ELSE 'also_viewed' END AS kind, all_ids[pos] AS neighbour
FROM (SELECT asin, all_ids, blen, generate_subscripts(all_ids, 1) AS pos FROM (
  SELECT asin, all_ids, len(coalesce(also_bought, []::VARCHAR[])) AS blen,
         row_number() OVER (PARTITION BY asin ORDER BY all_ids, len(coalesce(also_bought, []::VARCHAR[])) DESC) AS rn
  FROM records WHERE related_ok) WHERE rn = 1)
