export_lines AS (
  SELECT export, line_no, regexp_extract(export, '([^/]+)/[^/]*$', 1) AS kind,
         split_part(v, chr(9), 1) AS asin, split_part(v, chr(9), 2) AS value
  FROM (SELECT export, line_no, regexp_replace(value, '\r$', '') AS v FROM text_exports)
  WHERE contains(v, chr(9)) AND split_part(v, chr(9), 2) <> ''
),
first_export AS (
  SELECT kind, asin, arg_min(value, (line_no, export)) AS value FROM export_lines GROUP BY kind, asin
),
legacy_scores AS (
  SELECT asin, CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS legacy_score
  FROM first_export WHERE kind = 'product-scores'
),
legacy_related AS (
  SELECT asin, list_filter(string_split(regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1), ','), lambda s: s <> '') AS related
  FROM first_export WHERE kind = 'related-products'
),
legacy_titles AS (
  SELECT asin, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.title') END AS title
  FROM first_export WHERE kind = 'product-metadata'
)
