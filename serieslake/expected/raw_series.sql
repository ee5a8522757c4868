-- The series metadata read back as text; empty cells are null.
SELECT nullif(series_id, '') AS series_id, nullif(seasonal, '') AS seasonal,
       nullif(sector_code, '') AS sector_code, nullif(class_code, '') AS class_code,
       nullif(measure_code, '') AS measure_code, nullif(duration_code, '') AS duration_code,
       nullif(base_year, '') AS base_year, nullif(footnote_codes, '') AS footnote_codes,
       nullif(begin_year, '') AS begin_year, nullif(begin_period, '') AS begin_period,
       nullif(end_year, '') AS end_year, nullif(end_period, '') AS end_period
FROM series_catalog
