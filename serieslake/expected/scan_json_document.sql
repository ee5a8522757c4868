-- Records of every successful feed body, parsed as a document.
WITH hist_doc AS (
  SELECT fetch_id, fetched_at, body FROM population_fetches
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
),
hist_elems AS (SELECT fetch_id, fetched_at, unnest(json_extract(body, '$.data[*]')) AS e FROM hist_doc),
hist_raw AS (
  SELECT fetch_id, fetched_at,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$."Nation ID"') END AS Nation_ID,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Nation') END AS Nation,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Year') END AS Year,
    CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(e, '$.Population') AS DOUBLE) END AS Population,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$."Slug Nation"') END AS Slug_Nation
  FROM hist_elems
),
history AS (
  SELECT * FROM (
    SELECT fetch_id, fetched_at, trim(Nation_ID, ' ') AS nation_id, trim(Nation, ' ') AS nation,
           CASE WHEN regexp_full_match(trim(Year, ' '), '[0-9]+') THEN TRY_CAST(trim(Year, ' ') AS INTEGER) END AS year,
           CAST(trunc(Population) AS BIGINT) AS population
    FROM hist_raw
  ) WHERE year IS NOT NULL AND population IS NOT NULL
)
SELECT Nation_ID, Nation, Year, Population, Slug_Nation FROM hist_raw
