-- Best year per series by quarterly total, with labels.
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
),
clean_sec AS (SELECT trim(sector_code, ' ') AS sector_code, trim(sector_text, ' ') AS sector_name FROM sector_codes),
clean_mea AS (SELECT trim(measure_code, ' ') AS measure_code, trim(measure_text, ' ') AS measure_text FROM measure_codes),
year_totals AS (
  SELECT series_id, year, sum(value) AS total_value
  FROM clean_obs
  WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
  GROUP BY series_id, year
),
-- the highest total (NaN above all), then the earliest year that reaches it
highest AS (SELECT series_id, max(total_value) AS total_value FROM year_totals GROUP BY series_id),
winners AS (
  SELECT series_id, min(year) AS year, total_value
  FROM year_totals JOIN highest USING (series_id, total_value)
  GROUP BY series_id, total_value
)
SELECT
  winners.series_id,
  year,
  total_value,
  measure_text AS measure,
  sector_name AS industry,
  CASE WHEN clean_ser.series_id IS NOT NULL THEN concat_ws(' - ', sector_name, measure_text) END AS series_title
FROM winners
LEFT JOIN clean_ser ON clean_ser.series_id = winners.series_id
LEFT JOIN clean_sec USING (sector_code)
LEFT JOIN clean_mea USING (measure_code)
