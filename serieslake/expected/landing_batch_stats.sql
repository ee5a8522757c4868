-- Profile of every landed data-file version.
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
SELECT source_file, landed_at, count(*) AS n_rows,
       count(DISTINCT nullif(trim(series_id, ' '), '')) AS n_series,
       min(p_year) AS min_year, max(p_year) AS max_year,
       count(*) FILTER (WHERE p_series_id IS NULL OR p_year IS NULL OR p_value IS NULL) AS n_invalid
FROM parsed GROUP BY source_file, landed_at
