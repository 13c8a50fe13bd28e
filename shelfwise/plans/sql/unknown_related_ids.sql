-- needs: catalog
SELECT id AS asin, count(DISTINCT owner) AS referrers, count(*) AS occurrences
FROM (SELECT asin AS owner, unnest(related) AS id FROM related)
WHERE id NOT IN (SELECT asin FROM records) GROUP BY id
