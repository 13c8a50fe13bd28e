-- needs: catalog
SELECT asin, count(*) AS records, count(DISTINCT value) AS distinct_values, count(DISTINCT title) AS titles FROM records GROUP BY asin HAVING count(*) > 1
