-- needs: catalog
SELECT asin, min(value) AS value, count(*) AS records, count(DISTINCT value) AS distinct_values FROM records GROUP BY asin
