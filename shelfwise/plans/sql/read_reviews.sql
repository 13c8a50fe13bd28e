-- needs: reviews
SELECT file, line_no, ingested_at, asin, overall, reviewer_id,
  CASE WHEN unix_time IS NOT NULL THEN to_timestamp(unix_time) END AS review_time
FROM reviews
