-- Declared against observed first and last years per series.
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
SELECT d.series_id, d.declared_begin, d.declared_end, o.observed_first, o.observed_last,
       coalesce(d.declared_begin = o.observed_first AND d.declared_end = o.observed_last, false) AS consistent
FROM (
  SELECT DISTINCT series_id,
    CASE WHEN regexp_full_match(trim(begin_year, ' '), '[0-9]+') THEN TRY_CAST(trim(begin_year, ' ') AS INTEGER) END AS declared_begin,
    CASE WHEN regexp_full_match(trim(end_year, ' '), '[0-9]+') THEN TRY_CAST(trim(end_year, ' ') AS INTEGER) END AS declared_end,
    begin_year, end_year
  FROM clean_ser
) d
LEFT JOIN (SELECT series_id, min(year) AS observed_first, max(year) AS observed_last FROM clean_obs GROUP BY series_id) o
  ON d.series_id = o.series_id
