-- needs: catalog
WITH e AS (SELECT owner, id, count(*) AS n FROM
  (SELECT asin AS owner, unnest(related) AS id FROM related) GROUP BY owner, id)
SELECT f.owner AS a, f.id AS b, f.n AS a_to_b, r.n AS b_to_a
FROM e f JOIN e r ON r.owner = f.id AND r.id = f.owner WHERE f.owner < f.id
