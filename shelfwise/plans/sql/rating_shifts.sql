-- needs: reviews
WITH rated AS (
  SELECT asin, overall, CAST(to_timestamp(unix_time) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM reviews WHERE overall BETWEEN 1 AND 5 AND unix_time BETWEEN 0 AND 4102444800
),
splits AS (
  SELECT d.asin, d.day,
    avg(r.overall) FILTER (r.day < d.day) AS before, avg(r.overall) FILTER (r.day >= d.day) AS after,
    count(*) FILTER (r.day < d.day) AS n1, count(*) FILTER (r.day >= d.day) AS n2
  FROM (SELECT DISTINCT asin, day FROM rated) d JOIN rated r ON r.asin = d.asin
  GROUP BY d.asin, d.day
),
strengths AS (
  SELECT *, round(n1 * n2 / (n1 + n2) * (after - before) ** 2, 6) AS strength
  FROM splits WHERE n1 >= 10 AND n2 >= 10
)
SELECT asin, day AS shift_day, before, after, n1 AS ratings_before, n2 AS ratings_after, strength
FROM strengths
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY strength DESC, day) = 1
