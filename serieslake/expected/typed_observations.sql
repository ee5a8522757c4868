-- Every raw observation row with trimmed text and parsed year and value.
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
SELECT p_series_id AS series_id, p_year AS year, p_period AS period, p_value AS value,
       trim(nullif(footnote_codes, ''), ' ') AS footnote_codes, source_file, landed_at FROM parsed
