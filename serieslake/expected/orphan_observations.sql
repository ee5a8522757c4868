-- Series with clean rows but no metadata row.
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
clean_ser AS (
  SELECT trim(nullif(series_id, ''), ' ') AS series_id,
         trim(nullif(sector_code, ''), ' ') AS sector_code,
         trim(nullif(measure_code, ''), ' ') AS measure_code,
         trim(nullif(begin_year, ''), ' ') AS begin_year,
         trim(nullif(end_year, ''), ' ') AS end_year
  FROM series_catalog WHERE nullif(series_id, '') IS NOT NULL
)
SELECT series_id, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM clean_obs WHERE series_id NOT IN (SELECT series_id FROM clean_ser)
GROUP BY series_id
