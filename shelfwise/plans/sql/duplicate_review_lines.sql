-- needs: reviews
SELECT any_value(asin) AS asin,
  arg_min(file, (ingested_at, file, line_no)) AS first_file,
  arg_min(line_no, (ingested_at, file, line_no)) AS first_line_no,
  count(*) AS copies, count(DISTINCT file) AS files
FROM reviews GROUP BY value HAVING count(*) > 1
