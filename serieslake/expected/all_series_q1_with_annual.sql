-- First quarters of every series beside the population of the same year.
WITH clean_obs AS (
  SELECT * FROM (
    SELECT
      trim(nullif(series_id, ''), ' ') AS series_id,
      CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
      trim(nullif(period, ''), ' ') AS period,
      CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR trim(value, ' ') = 'NaN'
           THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value,
      trim(nullif(footnote_codes, ''), ' ') AS footnote_codes,
      source_file, landed_at
    FROM observations
  ) WHERE series_id IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
),
latest AS (
  SELECT arg_max(body, (fetched_at, fetch_id)) AS body
  FROM population_fetches WHERE http_status = 200 AND body IS NOT NULL
),
doc AS (
  SELECT body FROM latest
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
elems AS (SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM doc),
raw_pop AS (
  SELECT
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$."Nation ID"') END AS Nation_ID,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Nation') END AS Nation,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Year') END AS Year,
    CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(e, '$.Population') AS DOUBLE) END AS Population
  FROM elems
),
clean_pop AS (
  SELECT * FROM (
    SELECT trim(Nation_ID, ' ') AS nation_id, trim(Nation, ' ') AS nation,
           CASE WHEN regexp_full_match(trim(Year, ' '), '[0-9]+') THEN TRY_CAST(trim(Year, ' ') AS INTEGER) END AS year,
           CAST(trunc(Population) AS BIGINT) AS population
    FROM raw_pop
  ) WHERE year IS NOT NULL AND population IS NOT NULL
)
SELECT o.year, o.series_id, o.period, o.value, o.footnote_codes, p.population
FROM clean_obs o LEFT JOIN clean_pop p ON o.year = p.year
WHERE o.period = 'Q01'
