-- needs: 
SELECT export, line_no, regexp_extract(export, '([^/]+)/[^/]*$', 1) AS kind,
  split_part(v, chr(9), 1) AS asin, split_part(v, chr(9), 2) AS value
FROM (SELECT export, line_no, regexp_replace(value, '\r$', '') AS v FROM text_exports)
WHERE contains(v, chr(9)) AND split_part(v, chr(9), 2) <> ''
