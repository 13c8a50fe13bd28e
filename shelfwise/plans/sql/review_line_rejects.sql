-- needs: reviews
SELECT file, line_no, reject_reason AS reason FROM review_parsed WHERE reject_reason IS NOT NULL
