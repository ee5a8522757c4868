-- Raw observation rows breaking a hard rule, with the rules broken.
WITH parsed AS (
  SELECT
    trim(nullif(series_id, ''), ' ') AS p_series_id,
    CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS p_year,
    trim(nullif(period, ''), ' ') AS p_period,
    CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR trim(value, ' ') = 'NaN'
         THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS p_value,
    *
  FROM observations
)
SELECT series_id, year, period, value, footnote_codes, source_file, landed_at, reasons FROM (
  SELECT *, concat_ws(',',
      CASE WHEN p_series_id IS NULL THEN 'series_id_missing' END,
      CASE WHEN p_year IS NULL THEN 'year_invalid' END,
      CASE WHEN p_value IS NULL THEN 'value_invalid' END) AS reasons
  FROM parsed
) WHERE reasons <> ''
