-- needs: reviews
SELECT CAST(date_trunc('month', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
  count(*) AS reviews,
  count(*) FILTER (WHERE lag > 30) AS late, max(lag) AS max_lag_days
FROM (SELECT ingested_at,
        CAST(floor(epoch(ingested_at) / 86400) - floor(unix_time / 86400) AS BIGINT) AS lag
      FROM reviews WHERE unix_time IS NOT NULL) GROUP BY 1
