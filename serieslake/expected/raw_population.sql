-- Records of the latest successful population payload, one row per data element.
WITH latest AS (
  SELECT arg_max(body, (fetched_at, fetch_id)) AS body
  FROM population_fetches
  WHERE http_status = 200 AND body IS NOT NULL
),
doc AS (
  SELECT body FROM latest
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
),
elems AS (
  SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM doc
)
SELECT
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$."Nation ID"') END AS Nation_ID,
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Nation') END AS Nation,
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Year') END AS Year,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.Population') AS DOUBLE) END AS Population,
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$."Slug Nation"') END AS Slug_Nation
FROM elems
