-- Series code combinations lacking a sector or measure label.
WITH clean_ser AS (
  SELECT trim(nullif(series_id, ''), ' ') AS series_id,
         trim(nullif(sector_code, ''), ' ') AS sector_code,
         trim(nullif(measure_code, ''), ' ') AS measure_code,
         trim(nullif(begin_year, ''), ' ') AS begin_year,
         trim(nullif(end_year, ''), ' ') AS end_year
  FROM series_catalog WHERE nullif(series_id, '') IS NOT NULL
),
clean_sec AS (SELECT trim(sector_code, ' ') AS sector_code, trim(sector_text, ' ') AS sector_name FROM sector_codes),
clean_mea AS (SELECT trim(measure_code, ' ') AS measure_code, trim(measure_text, ' ') AS measure_text FROM measure_codes)
SELECT series_id, sector_code, measure_code, missing FROM (
  SELECT DISTINCT series_id, sector_code, measure_code,
    CASE
      WHEN sector_code NOT IN (SELECT sector_code FROM clean_sec WHERE sector_code IS NOT NULL) OR sector_code IS NULL THEN
        CASE WHEN measure_code NOT IN (SELECT measure_code FROM clean_mea WHERE measure_code IS NOT NULL) OR measure_code IS NULL THEN 'both' ELSE 'sector' END
      WHEN measure_code NOT IN (SELECT measure_code FROM clean_mea WHERE measure_code IS NOT NULL) OR measure_code IS NULL THEN 'measure'
    END AS missing
  FROM clean_ser
) WHERE missing IS NOT NULL
