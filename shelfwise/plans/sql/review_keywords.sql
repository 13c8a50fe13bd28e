-- needs: reviews
WITH texts AS (
  SELECT DISTINCT asin, value, lower(json_extract_string(value, '$.reviewText')) AS text
  FROM reviews WHERE json_type(value, '$.reviewText') = 'VARCHAR'
),
held AS (
  SELECT asin, word, count(*) AS reviews
  FROM (SELECT asin, unnest(list_distinct(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM texts)
  GROUP BY asin, word
),
spread AS (SELECT word, count(*) AS products FROM held GROUP BY word),
weighed AS (
  SELECT asin, word, reviews, round(reviews * ln((SELECT count(DISTINCT asin) FROM texts) / products), 6) AS weight
  FROM held JOIN spread USING (word)
)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY weight DESC, word) AS INTEGER) AS rank, word, reviews,
  weight
FROM weighed WHERE weight > 0
QUALIFY rank <= 10
