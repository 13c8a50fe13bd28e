review_lines AS (
  SELECT file, line_no, ingested_at, value,
         CASE WHEN json_valid(value) THEN value END AS doc
  FROM review_json
  WHERE {review_filter}
),
review_parsed AS (
  SELECT file, line_no, ingested_at, value,
    CASE WHEN doc IS NULL THEN 'not_json'
         WHEN json_type(doc::JSON) <> 'OBJECT' THEN 'not_object'
         WHEN json_extract_string(doc, '$.asin') IS NULL THEN 'no_asin' END AS reject_reason,
    json_extract_string(doc, '$.asin') AS asin,
    CASE WHEN json_type(doc, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(doc, '$.overall') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(doc, '$.overall'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN TRY_CAST(json_extract_string(doc, '$.overall') AS DOUBLE) END AS overall_raw,
    CASE WHEN json_type(doc, '$.reviewerID') = 'VARCHAR'
         THEN json_extract_string(doc, '$.reviewerID') END AS reviewer_id,
    CASE WHEN json_type(doc, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(doc, '$.unixReviewTime') AS BIGINT) END AS unix_time
  FROM review_lines
),
reviews AS (
  SELECT file, line_no, ingested_at, value, asin, reviewer_id, unix_time,
         CASE WHEN isfinite(overall_raw) THEN overall_raw END AS overall
  FROM review_parsed WHERE reject_reason IS NULL
),
rating_totals AS (
  SELECT asin, count(overall) AS n, sum(overall) AS total
  FROM reviews WHERE overall IS NOT NULL GROUP BY asin
),
scores AS (
  SELECT asin, CAST(printf('%.2f', (total / n) * n / (total / n + n)) AS DOUBLE) AS score
  FROM rating_totals WHERE total / n + n <> 0
)
