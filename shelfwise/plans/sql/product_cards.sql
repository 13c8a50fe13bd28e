-- needs: catalog
SELECT asin, title, imageURL FROM (
  SELECT asin, title, coalesce(image[1], '') AS imageURL,
         row_number() OVER (PARTITION BY asin ORDER BY title, coalesce(image[1], '')) AS rn
  FROM records
  WHERE title IS NOT NULL
    AND (image_type IS NULL OR image_type = 'NULL' OR (image_type = 'ARRAY' AND len(image) > 0 AND image[1] IS NOT NULL)))
WHERE rn = 1
