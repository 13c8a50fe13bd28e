-- needs: reviews
-- review filter: ingested_at <= TIMESTAMPTZ '2014-07-01 00:00:00+00'
SELECT asin, score FROM scores
