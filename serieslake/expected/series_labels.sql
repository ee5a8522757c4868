-- Labels and title of every clean series row.
WITH clean_ser AS (
  SELECT trim(nullif(series_id, ''), ' ') AS series_id,
         trim(nullif(sector_code, ''), ' ') AS sector_code,
         trim(nullif(measure_code, ''), ' ') AS measure_code,
         trim(nullif(begin_year, ''), ' ') AS begin_year,
         trim(nullif(end_year, ''), ' ') AS end_year
  FROM series_catalog WHERE nullif(series_id, '') IS NOT NULL
),
clean_sec AS (SELECT trim(sector_code, ' ') AS sector_code, trim(sector_text, ' ') AS sector_name FROM sector_codes),
clean_mea AS (SELECT trim(measure_code, ' ') AS measure_code, trim(measure_text, ' ') AS measure_text FROM measure_codes),
labels AS (
  SELECT s.series_id, m.measure_text AS measure, c.sector_name AS industry,
         concat_ws(' - ', c.sector_name, m.measure_text) AS series_title
  FROM clean_ser s
  LEFT JOIN clean_sec c ON s.sector_code = c.sector_code
  LEFT JOIN clean_mea m ON s.measure_code = m.measure_code
)
SELECT series_id, measure, industry, series_title FROM labels
