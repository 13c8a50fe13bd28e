-- needs: catalog
WITH titles AS (
  SELECT asin, title, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM metadata WHERE title IS NOT NULL
),
phrases AS (SELECT unnest(['wireless headphones', 'Café kettle', 'puzzle for kids']) AS phrase),
terms AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM phrases),
postings AS (
  SELECT asin, word, count(*) AS f, any_value(len) AS len
  FROM (SELECT asin, len(words) AS len, unnest(words) AS word FROM titles) GROUP BY asin, word
),
frequencies AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
collection AS (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM titles),
found AS (
  SELECT phrase, asin, round(sum(
    ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean_length)), 6) AS relevance
  FROM terms JOIN postings USING (word) JOIN frequencies USING (word), collection
  GROUP BY phrase, asin
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY relevance DESC, asin) AS INTEGER) AS rank, asin,
  title, relevance
FROM found JOIN titles USING (asin)
QUALIFY rank <= 20
