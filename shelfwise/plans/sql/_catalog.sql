catalog_lines AS (
  SELECT file, line_no, dumped_at, value,
         CASE WHEN json_valid(value) THEN value END AS doc
  FROM catalog_json
),
catalog_parsed AS (
  SELECT file, line_no, dumped_at, value,
    CASE WHEN doc IS NULL THEN 'not_json'
         WHEN json_type(doc::JSON) <> 'OBJECT' THEN 'not_object'
         WHEN json_extract_string(doc, '$.asin') IS NULL THEN 'no_asin' END AS reject_reason,
    json_extract_string(doc, '$.asin') AS asin,
    CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS title,
    CASE WHEN json_type(doc, '$.imUrl') = 'VARCHAR' THEN json_extract_string(doc, '$.imUrl') END AS imUrl,
    json_type(doc, '$.image') AS image_type,
    CASE WHEN json_type(doc, '$.image') = 'ARRAY' THEN json_extract_string(doc, '$.image[*]') END AS image,
    json_type(doc, '$.related') AS related_type,
    coalesce(json_type(doc, '$.related.also_bought'), 'NULL') AS ab_type,
    coalesce(json_type(doc, '$.related.also_viewed'), 'NULL') AS av_type,
    CASE WHEN json_type(doc, '$.related.also_bought') = 'ARRAY'
         THEN json_extract_string(doc, '$.related.also_bought[*]') END AS also_bought,
    CASE WHEN json_type(doc, '$.related.also_viewed') = 'ARRAY'
         THEN json_extract_string(doc, '$.related.also_viewed[*]') END AS also_viewed
  FROM catalog_lines
),
records AS (
  SELECT *,
    related_type = 'OBJECT' AND ab_type IN ('ARRAY', 'NULL') AND av_type IN ('ARRAY', 'NULL')
      AND coalesce(list_count(also_bought) = len(also_bought), TRUE)
      AND coalesce(list_count(also_viewed) = len(also_viewed), TRUE) AS related_ok,
    list_concat(coalesce(also_bought, []::VARCHAR[]), coalesce(also_viewed, []::VARCHAR[])) AS all_ids
  FROM catalog_parsed WHERE reject_reason IS NULL
),
related AS (
  SELECT asin, min(all_ids) AS related FROM records WHERE related_ok GROUP BY asin
),
metadata AS (
  SELECT asin, title, imUrl AS imgUrl FROM (
    SELECT asin, title, imUrl, row_number() OVER (
      PARTITION BY asin ORDER BY title ASC NULLS FIRST, imUrl ASC NULLS FIRST) AS rn
    FROM records) WHERE rn = 1
)
