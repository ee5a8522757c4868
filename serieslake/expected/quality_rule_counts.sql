-- Rows failing each observation rule.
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
SELECT rule, hard, failing_rows, total_rows FROM (
  SELECT 1 AS o, 'series_id_missing' AS rule, true AS hard, count(*) FILTER (WHERE p_series_id IS NULL) AS failing_rows, count(*) AS total_rows FROM parsed
  UNION ALL SELECT 2, 'year_invalid', true, count(*) FILTER (WHERE p_year IS NULL), count(*) FROM parsed
  UNION ALL SELECT 3, 'value_invalid', true, count(*) FILTER (WHERE p_value IS NULL), count(*) FROM parsed
  UNION ALL SELECT 4, 'value_nan', false, count(*) FILTER (WHERE isnan(p_value)), count(*) FROM parsed
  UNION ALL SELECT 5, 'period_missing', false, count(*) FILTER (WHERE p_period IS NULL), count(*) FROM parsed
  UNION ALL SELECT 6, 'period_unknown', false, count(*) FILTER (WHERE p_period IS NOT NULL AND p_period NOT IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')), count(*) FROM parsed
)
