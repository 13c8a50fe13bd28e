-- needs: catalog
SELECT p.file, min(p.dumped_at) AS dumped_at, count(*) AS lines,
  count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE reject_reason IS NULL AND related_type = 'OBJECT' AND ab_type IN ('ARRAY', 'NULL')
                   AND av_type IN ('ARRAY', 'NULL')
                   AND coalesce(list_count(also_bought) = len(also_bought), TRUE)
                   AND coalesce(list_count(also_viewed) = len(also_viewed), TRUE)) AS with_related,
  count(*) FILTER (WHERE reject_reason IS NULL AND title IS NOT NULL
                   AND (image_type IS NULL OR image_type = 'NULL'
                        OR (image_type = 'ARRAY' AND len(image) > 0 AND image[1] IS NOT NULL))) AS with_card,
  count(DISTINCT asin) FILTER (WHERE reject_reason IS NULL) AS products
FROM catalog_parsed p GROUP BY p.file
