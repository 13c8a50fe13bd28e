-- needs: catalog
SELECT file, line_no, reject_reason AS reason FROM catalog_parsed WHERE reject_reason IS NOT NULL
