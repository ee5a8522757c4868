-- Clean series metadata: every column trimmed (empty is null), rows without an id dropped.
SELECT
  trim(nullif(series_id, ''), ' ') AS series_id,
  trim(nullif(seasonal, ''), ' ') AS seasonal,
  trim(nullif(sector_code, ''), ' ') AS sector_code,
  trim(nullif(class_code, ''), ' ') AS class_code,
  trim(nullif(measure_code, ''), ' ') AS measure_code,
  trim(nullif(duration_code, ''), ' ') AS duration_code,
  trim(nullif(base_year, ''), ' ') AS base_year,
  trim(nullif(footnote_codes, ''), ' ') AS footnote_codes,
  trim(nullif(begin_year, ''), ' ') AS begin_year,
  trim(nullif(begin_period, ''), ' ') AS begin_period,
  trim(nullif(end_year, ''), ' ') AS end_year,
  trim(nullif(end_period, ''), ' ') AS end_period
FROM series_catalog
WHERE nullif(series_id, '') IS NOT NULL
