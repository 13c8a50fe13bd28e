-- needs: catalog
SELECT id AS asin, count(DISTINCT owner) AS referrers, count(*) AS occurrences,
  id IN (SELECT asin FROM records) AS in_catalog
FROM (SELECT asin AS owner, unnest(related) AS id FROM related) GROUP BY id
