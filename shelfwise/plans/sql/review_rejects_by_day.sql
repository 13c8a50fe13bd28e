-- needs: reviews
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS delivery_day, reject_reason AS reason, count(*) AS lines
FROM review_parsed WHERE reject_reason IS NOT NULL GROUP BY 1, 2
