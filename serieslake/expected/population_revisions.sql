-- Nation-years whose population changed across responses.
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
         THEN CAST(json_extract(e, '$.Population') AS DOUBLE) END AS Population
  FROM hist_elems
),
history AS (
  SELECT * FROM (
    SELECT fetch_id, fetched_at, trim(Nation_ID, ' ') AS nation_id, trim(Nation, ' ') AS nation,
           CASE WHEN regexp_full_match(trim(Year, ' '), '[0-9]+') THEN TRY_CAST(trim(Year, ' ') AS INTEGER) END AS year,
           CAST(trunc(Population) AS BIGINT) AS population
    FROM hist_raw
  ) WHERE year IS NOT NULL AND population IS NOT NULL
),
versions AS (
  SELECT nation_id, year, fetch_id, fetched_at, max(population) AS population
  FROM history GROUP BY nation_id, year, fetch_id, fetched_at
),
seq AS (
  SELECT *, lag(population) OVER (PARTITION BY nation_id, year ORDER BY fetched_at, fetch_id) AS prev,
         row_number() OVER (PARTITION BY nation_id, year ORDER BY fetched_at, fetch_id) AS rn_asc,
         row_number() OVER (PARTITION BY nation_id, year ORDER BY fetched_at DESC, fetch_id DESC) AS rn_desc
  FROM versions
)
SELECT nation_id, year,
       max(fetched_at) FILTER (WHERE rn_asc = 1) AS first_fetched_at,
       max(population) FILTER (WHERE rn_asc = 1) AS first_population,
       max(fetched_at) FILTER (WHERE rn_desc = 1) AS last_fetched_at,
       max(population) FILTER (WHERE rn_desc = 1) AS last_population,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> population) AS n_changes
FROM seq GROUP BY nation_id, year
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> population) > 0
