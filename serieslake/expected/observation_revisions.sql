-- How each observation's value changed across landings.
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
versions AS (SELECT series_id, year, period, landed_at, max(value) AS value FROM clean_obs GROUP BY ALL),
seq AS (
  SELECT *, lag(value) OVER (PARTITION BY series_id, year, period ORDER BY landed_at) AS prev,
         row_number() OVER (PARTITION BY series_id, year, period ORDER BY landed_at) AS rn_asc,
         row_number() OVER (PARTITION BY series_id, year, period ORDER BY landed_at DESC) AS rn_desc
  FROM versions
)
SELECT series_id, year, period,
       max(landed_at) FILTER (WHERE rn_asc = 1) AS first_landed_at,
       max(value) FILTER (WHERE rn_asc = 1) AS first_value,
       max(landed_at) FILTER (WHERE rn_desc = 1) AS last_landed_at,
       max(value) FILTER (WHERE rn_desc = 1) AS last_value,
       count(*) AS n_versions,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM value) AS n_changes
FROM seq GROUP BY series_id, year, period
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM value) > 0
